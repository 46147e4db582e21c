-- Daily GMV over all messages beside GMV that counts each order line once, by its last message.
WITH msg AS (
  SELECT feed_offset, payload FROM order_feed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), parsed AS (
  SELECT feed_offset, json_extract_string(payload, '$.id') AS id,
         TRY_CAST(trim(json_extract_string(payload, '$.ts')) AS DECIMAL(38, 9)) AS n,
         TRY_CAST(trim(json_extract_string(payload, '$.total_amount')) AS DECIMAL(18, 2)) AS amount
  FROM msg
), lines AS (
  SELECT feed_offset, amount, CASE WHEN trim(id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '' THEN id END AS id,
         CAST(make_timestamp(CAST(floor(CASE WHEN n < 100000000000 THEN n * 1000000 ELSE n * 1000 END) AS BIGINT)) + INTERVAL 8 HOUR AS DATE) AS ds
  FROM parsed WHERE n IS NOT NULL AND amount IS NOT NULL
), marked AS (
  SELECT *, id IS NULL OR feed_offset = max(feed_offset) OVER (PARTITION BY id) AS newest FROM lines
)
SELECT ds, CAST(sum(amount) AS DECIMAL(18, 2)) AS published_gmv,
       CAST(coalesce(sum(amount) FILTER (newest), 0) AS DECIMAL(18, 2)) AS latest_gmv,
       CAST(coalesce(sum(amount) FILTER (NOT newest), 0) AS DECIMAL(18, 2)) AS overcount,
       count(*) AS message_count, count(*) FILTER (newest) AS line_count
FROM marked GROUP BY ds
