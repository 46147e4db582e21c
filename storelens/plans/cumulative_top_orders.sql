-- Top five (order line id, product) pairs per day-to-date window, by brute
-- force over every (line, later mark) pair of the line's local day.
WITH msg AS (
  SELECT payload FROM order_feed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), parsed AS (
  SELECT json_extract_string(payload, '$.id') AS id,
         regexp_replace(replace(replace(json_extract_string(payload, '$.product_id'), chr(10), ''), '\n', ''), '^\s+|\s+$', '', 'g') AS product,
         TRY_CAST(trim(json_extract_string(payload, '$.ts')) AS DECIMAL(38, 9)) AS n,
         TRY_CAST(trim(json_extract_string(payload, '$.total_amount')) AS DECIMAL(18, 2)) AS amount
  FROM msg
), lines AS (
  SELECT id, product, amount,
         make_timestamp(CAST(floor(CASE WHEN n < 100000000000 THEN n * 1000000 ELSE n * 1000 END) AS BIGINT)) AS event_time
  FROM parsed WHERE n IS NOT NULL AND amount IS NOT NULL
), local AS (
  SELECT *, CAST(event_time + INTERVAL 8 HOUR AS DATE) AS ds FROM lines
), marks AS (
  SELECT d.ds, CAST(d.ds AS TIMESTAMP) - INTERVAL 8 HOUR + m.mark * INTERVAL 10 MINUTE AS window_end
  FROM (SELECT DISTINCT ds FROM local) d, range(1, 145) m(mark)
), sums AS (
  SELECT k.ds, k.window_end, l.id, l.product, sum(l.amount) AS amount
  FROM marks k JOIN local l ON l.ds = k.ds AND l.event_time < k.window_end
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ds, window_end ORDER BY amount DESC, id ASC NULLS FIRST, product ASC NULLS FIRST) AS rank
  FROM sums
)
SELECT ds, window_end, CAST(rank AS INTEGER) AS rank, id, product AS product_id, CAST(amount AS DECIMAL(18, 2)) AS amount
FROM ranked WHERE rank <= 5
