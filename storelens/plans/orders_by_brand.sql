-- Distinct orders and buyers per brand over the last 1, 7 and 30 days up to 2026-04-14.
WITH o AS (
  SELECT id, user_id, CAST(try_strptime(create_time, '%m/%d/%Y %H:%M:%S') AS DATE) AS d
  FROM (SELECT DISTINCT ON (id) * FROM order_info)
  WHERE user_id IS NOT NULL AND regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), l AS (SELECT DISTINCT ON (id) * FROM order_detail),
periods AS (SELECT * FROM (VALUES (1), (7), (30)) p(n))
SELECT '2026-04-14' AS dt, CAST(p.n AS INTEGER) AS recent_days, s.tm_id, s.tm_name,
       count(DISTINCT o.id) AS order_count, count(DISTINCT o.user_id) AS order_user_count
FROM l JOIN sku_info s ON s.id = l.sku_id JOIN o ON o.id = l.order_id
JOIN periods p ON o.d BETWEEN DATE '2026-04-14' - (p.n - 1) AND DATE '2026-04-14'
WHERE o.d IS NOT NULL
GROUP BY ALL
