-- Click logs with a non-blank id and action and a positive click-log time
-- (above 1e12 milliseconds, else seconds), with the UTC+8 day.
WITH t AS (SELECT *, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs),
e AS (
  SELECT *, CASE WHEN n > 0 AND n < 100000000000000000
                 THEN make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) END AS event_time
  FROM t
)
SELECT log_id, user_id, log_type, opa, product_id, event_time, CAST(event_time + INTERVAL 8 HOUR AS DATE) AS ds
FROM e
WHERE log_id IS NOT NULL AND trim(log_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
  AND opa IS NOT NULL AND trim(opa, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
  AND event_time IS NOT NULL
