-- Users with orders on three consecutive dates within 2026-04-08 to 2026-04-14.
WITH o AS (
  SELECT DISTINCT user_id, CAST(try_strptime(create_time, '%m/%d/%Y %H:%M:%S') AS DATE) AS d
  FROM (SELECT DISTINCT ON (id) * FROM order_info)
  WHERE user_id IS NOT NULL AND regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), w AS (SELECT * FROM o WHERE d BETWEEN DATE '2026-04-08' AND DATE '2026-04-14')
SELECT '2026-04-14' AS dt, 7 AS recent_days,
       count(DISTINCT a.user_id) AS order_continuously_user_count
FROM w a JOIN w b ON b.user_id = a.user_id AND b.d = a.d + 1 JOIN w c ON c.user_id = a.user_id AND c.d = a.d + 2
