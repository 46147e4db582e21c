-- Each click log's time under the click-log, strict and 2020-floor rules, with UTC+8 days.
WITH t AS (SELECT log_id, trim(ts) AS s, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs),
e AS (
  SELECT log_id, s,
         CASE WHEN n > 0 AND n < 100000000000000000
              THEN make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) END AS time_logs,
         CASE WHEN regexp_full_match(s, '[0-9]{10}') THEN make_timestamp(CAST(s AS BIGINT) * 1000000)
              WHEN regexp_full_match(s, '[0-9]{13}') THEN make_timestamp(CAST(s AS BIGINT) * 1000) END AS time_strict
  FROM t
)
SELECT log_id, s AS ts, time_logs, time_strict,
       CASE WHEN time_logs >= TIMESTAMP '2019-12-31 16:00:00' THEN time_logs END AS time_floor,
       CAST(time_logs + INTERVAL 8 HOUR AS DATE) AS ds_logs,
       CAST(time_strict + INTERVAL 8 HOUR AS DATE) AS ds_strict,
       CAST(CASE WHEN time_logs >= TIMESTAMP '2019-12-31 16:00:00' THEN time_logs END + INTERVAL 8 HOUR AS DATE) AS ds_floor
FROM e
