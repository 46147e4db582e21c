-- The message with the largest feed offset per non-blank order line id.
WITH m AS (
  SELECT feed_offset, payload FROM order_feed
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), f AS (
  SELECT feed_offset, json_extract_string(payload, '$.id') AS id, json_extract_string(payload, '$.order_id') AS order_id,
         json_extract_string(payload, '$.user_id') AS user_id, json_extract_string(payload, '$.product_id') AS product_id,
         TRY_CAST(trim(json_extract_string(payload, '$.total_amount'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(18, 2)) AS total_amount,
         json_extract_string(payload, '$.op') AS op,
         TRY_CAST(trim(json_extract_string(payload, '$.ts'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38, 9)) AS n
  FROM m
)
SELECT id, arg_max(order_id, feed_offset) AS order_id, arg_max(user_id, feed_offset) AS user_id,
       arg_max(product_id, feed_offset) AS product_id, arg_max(total_amount, feed_offset) AS total_amount, arg_max(op, feed_offset) AS op,
       arg_max(CASE WHEN abs(n) < 100000000000000000 THEN make_timestamp(CAST(floor(CASE WHEN n < 100000000000 THEN n * 1000000 ELSE n * 1000 END) AS BIGINT)) END, feed_offset) AS event_time,
       max(feed_offset) AS feed_offset
FROM f WHERE id IS NOT NULL AND trim(id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
GROUP BY id
