-- Click logs arriving more than 5 seconds after their event time.
WITH t AS (
  SELECT log_id, arrival_time, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
), e AS (
  SELECT log_id, arrival_time,
         make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS event_time
  FROM t WHERE n > 0 AND n < 100000000000000000
)
SELECT log_id, event_time, arrival_time,
       CAST(epoch_us(arrival_time) - epoch_us(event_time) AS DOUBLE) / 1000000 AS lateness_s
FROM e WHERE epoch_us(arrival_time) - epoch_us(event_time) > 5000000
