-- Thirty-day repurchase rate per brand up to 2026-04-14.
WITH o AS (
  SELECT id, user_id, CAST(try_strptime(create_time, '%m/%d/%Y %H:%M:%S') AS DATE) AS d
  FROM (SELECT DISTINCT ON (id) * FROM order_info)
  WHERE user_id IS NOT NULL AND regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), l AS (SELECT DISTINCT ON (id) * FROM order_detail),
buyers AS (
  SELECT s.tm_id, s.tm_name, o.user_id, count(DISTINCT o.id) AS orders
  FROM l JOIN sku_info s ON s.id = l.sku_id JOIN o ON o.id = l.order_id
  WHERE o.d BETWEEN DATE '2026-04-14' - 29 AND DATE '2026-04-14'
  GROUP BY ALL
)
SELECT '2026-04-14' AS dt, 30 AS recent_days, tm_id, tm_name,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS order_repeat_rate
FROM buyers GROUP BY tm_id, tm_name
