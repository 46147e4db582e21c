-- The dashboard by brute force: every order line joined to every later
-- 10-minute mark of its UTC+8 day; per window the GMV and the five largest
-- (id, product) pairs and products, comma-joined in rank order.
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
  FROM (SELECT ds, min(event_time) AS first_time FROM local GROUP BY ds) d, range(1, 145) m(mark)
  WHERE CAST(d.ds AS TIMESTAMP) - INTERVAL 8 HOUR + m.mark * INTERVAL 10 MINUTE > d.first_time
), inwin AS (
  SELECT k.ds, k.window_end, l.id, l.product, l.amount FROM marks k JOIN local l ON l.ds = k.ds AND l.event_time < k.window_end
), totals AS (
  SELECT ds, window_end, CAST(sum(amount) AS DECIMAL(18, 2)) AS gmv FROM inwin GROUP BY ALL
), pairs AS (
  SELECT ds, window_end, id, product, sum(amount) AS a FROM inwin GROUP BY ALL
), pair_rank AS (
  SELECT *, row_number() OVER (PARTITION BY ds, window_end ORDER BY a DESC, id ASC NULLS FIRST, product ASC NULLS FIRST) AS r FROM pairs
), prods AS (
  SELECT ds, window_end, product, sum(amount) AS a FROM inwin GROUP BY ALL
), prod_rank AS (
  SELECT *, row_number() OVER (PARTITION BY ds, window_end ORDER BY a DESC, product ASC NULLS FIRST) AS r FROM prods
), top_ids AS (
  SELECT ds, window_end, string_agg(id, ',' ORDER BY r) AS top5_ids FROM pair_rank WHERE r <= 5 GROUP BY ALL
), top_prods AS (
  SELECT ds, window_end, string_agg(product, ',' ORDER BY r) AS top5_product_ids FROM prod_rank WHERE r <= 5 GROUP BY ALL
)
SELECT t.ds, strftime(CAST(t.ds AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(t.window_end + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS window_end, t.gmv,
       coalesce(i.top5_ids, '') AS top5_ids, coalesce(p.top5_product_ids, '') AS top5_product_ids
FROM totals t
LEFT JOIN top_ids i ON i.ds = t.ds AND i.window_end = t.window_end
LEFT JOIN top_prods p ON p.ds = t.ds AND p.window_end = t.window_end
