-- Readable order messages whose event time is more than one second behind
-- the highest event time of the messages before them in feed order.
WITH m AS (
  SELECT feed_offset, payload FROM order_feed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), f AS (
  SELECT feed_offset, json_extract_string(payload, '$.id') AS id, json_extract_string(payload, '$.order_id') AS order_id,
         TRY_CAST(trim(json_extract_string(payload, '$.ts'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38, 9)) AS n
  FROM m
), t AS (
  SELECT feed_offset, id, order_id,
         make_timestamp(CAST(floor(CASE WHEN n < 100000000000 THEN n * 1000000 ELSE n * 1000 END) AS BIGINT)) AS event_time
  FROM f WHERE abs(n) < 100000000000000000
), w AS (
  SELECT *, max(event_time) OVER (ORDER BY feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 SECOND AS watermark FROM t
)
SELECT feed_offset, id, order_id, event_time, CAST(event_time + INTERVAL 8 HOUR AS DATE) AS ds, watermark,
       CAST(epoch_us(watermark) - epoch_us(event_time) AS DOUBLE) / 1000000 AS behind_s
FROM w WHERE event_time < watermark
