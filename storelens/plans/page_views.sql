-- Daily views of the six business pages (case-sensitive), counting rows whose
-- click-log time is on or after 2020-01-01 00:00 UTC+8.
WITH t AS (
  SELECT log_type, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE log_type IN ('search', 'home', 'product_list', 'login', 'product_detail', 'payment')
), e AS (
  SELECT log_type,
         make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS et
  FROM t WHERE n > 0 AND n < 100000000000000000
)
SELECT CAST(et + INTERVAL 8 HOUR AS DATE) AS ds, log_type AS page_name, count(*) AS pv
FROM e WHERE et >= TIMESTAMP '2019-12-31 16:00:00'
GROUP BY ALL
