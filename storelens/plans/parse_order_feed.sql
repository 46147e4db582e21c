-- Typed order lines of every order message whose payload is a JSON object.
WITH m AS (
  SELECT feed_offset, payload FROM order_feed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), f AS (
  SELECT feed_offset, json_extract_string(payload, '$.id') AS id, json_extract_string(payload, '$.order_id') AS order_id,
         json_extract_string(payload, '$.user_id') AS user_id, json_extract_string(payload, '$.product_id') AS product_id,
         TRY_CAST(trim(json_extract_string(payload, '$.sale_num'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS sale_num,
         TRY_CAST(trim(json_extract_string(payload, '$.sale_amount'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(18, 2)) AS sale_amount,
         TRY_CAST(trim(json_extract_string(payload, '$.total_amount'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(18, 2)) AS total_amount,
         json_extract_string(payload, '$.op') AS op,
         TRY_CAST(trim(json_extract_string(payload, '$.ts'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38, 9)) AS n
  FROM m
), t AS (
  SELECT *, CASE WHEN abs(n) < 100000000000000000
                 THEN make_timestamp(CAST(floor(CASE WHEN n < 100000000000 THEN n * 1000000 ELSE n * 1000 END) AS BIGINT)) END AS event_time
  FROM f
)
SELECT feed_offset, id, order_id, user_id, product_id, sale_num, sale_amount, total_amount, op, event_time,
       CAST(event_time + INTERVAL 8 HOUR AS DATE) AS ds
FROM t
