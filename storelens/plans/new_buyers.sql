-- Users whose first order date falls in the last 1, 7 or 30 days up to 2026-04-14.
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info),
firsts AS (
  SELECT user_id, min(CAST(try_strptime(create_time, '%m/%d/%Y %H:%M:%S') AS DATE)) AS f
  FROM o WHERE user_id IS NOT NULL
    AND regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(create_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL
  GROUP BY user_id
), periods AS (SELECT * FROM (VALUES (1), (7), (30)) p(n))
SELECT '2026-04-14' AS dt, CAST(p.n AS INTEGER) AS recent_days,
       count(f.user_id) AS new_order_user_count
FROM periods p LEFT JOIN firsts f ON f.f BETWEEN DATE '2026-04-14' - (p.n - 1) AND DATE '2026-04-14'
GROUP BY p.n
