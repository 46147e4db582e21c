-- Day-to-date GMV by brute force: every order line joined to every
-- 10-minute mark of its local (UTC+8) day that ends strictly after it.
WITH msg AS (
  SELECT payload FROM order_feed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), parsed AS (
  SELECT TRY_CAST(trim(json_extract_string(payload, '$.ts')) AS DECIMAL(38, 9)) AS n,
         TRY_CAST(trim(json_extract_string(payload, '$.total_amount')) AS DECIMAL(18, 2)) AS amount
  FROM msg
), lines AS (
  SELECT amount,
         make_timestamp(CAST(floor(CASE WHEN n < 100000000000 THEN n * 1000000 ELSE n * 1000 END) AS BIGINT)) AS event_time
  FROM parsed WHERE n IS NOT NULL AND amount IS NOT NULL
), local AS (
  SELECT amount, event_time, CAST(event_time + INTERVAL 8 HOUR AS DATE) AS ds FROM lines
), marks AS (
  SELECT d.ds, m.mark, CAST(d.ds AS TIMESTAMP) - INTERVAL 8 HOUR AS window_start,
         CAST(d.ds AS TIMESTAMP) - INTERVAL 8 HOUR + m.mark * INTERVAL 10 MINUTE AS window_end
  FROM (SELECT DISTINCT ds FROM local) d, range(1, 145) m(mark)
), joined AS (
  SELECT k.ds, k.window_start, k.window_end, l.amount, l.event_time
  FROM marks k JOIN local l ON l.ds = k.ds AND l.event_time < k.window_end
), first_mark AS (
  SELECT ds, min(event_time) AS first_time FROM local GROUP BY ds
)
SELECT j.ds, j.window_start, j.window_end, CAST(sum(j.amount) AS DECIMAL(18, 2)) AS gmv
FROM joined j JOIN first_mark f ON f.ds = j.ds
WHERE j.window_end > f.first_time
GROUP BY j.ds, j.window_start, j.window_end
