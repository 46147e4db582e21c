-- Business-page logs with a time on or after 2020-01-01 UTC+8; for_paths marks a non-blank user.
WITH t AS (
  SELECT log_id, user_id, log_type, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE log_type IN ('search', 'home', 'product_list', 'login', 'product_detail', 'payment')
), e AS (
  SELECT *, make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS event_time
  FROM t WHERE n > 0 AND n < 100000000000000000
)
SELECT log_id, user_id, log_type, event_time, CAST(event_time + INTERVAL 8 HOUR AS DATE) AS ds,
       coalesce(user_id IS NOT NULL AND trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '', false) AS for_paths
FROM e WHERE event_time >= TIMESTAMP '2019-12-31 16:00:00'
