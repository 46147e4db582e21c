-- String cells of distinct order rows with a parseable create time, under
-- row keys hash_NN|epoch_ms|order_id, NN = |Java string hash of the id| mod 4.
WITH o AS (
  SELECT DISTINCT * FROM order_info
), t AS (
  SELECT *, CAST(id AS VARCHAR) AS oid,
         epoch_ms(try_strptime(create_time, '%m/%d/%Y %H:%M:%S') - INTERVAL 8 HOUR) AS ems
  FROM o WHERE regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(create_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL
), h AS (
  SELECT *, list_reduce([CAST(0 AS BIGINT)] || list_transform(string_split(oid, ''), lambda ch: CAST(unicode(ch) AS BIGINT)),
                        lambda acc, u: (acc * 31 + u) % 4294967296) AS u32
  FROM t
), b AS (
  SELECT *, CAST(abs(CASE WHEN u32 >= 2147483648 THEN u32 - 4294967296 ELSE u32 END) % 4 AS INTEGER) AS bucket FROM h
), k AS (
  SELECT bucket, 'hash_' || lpad(CAST(bucket AS VARCHAR), 2, '0') || '|' || CAST(ems AS VARCHAR) || '|' || oid AS row_key,
         oid, create_time, final_total_amount, order_status
  FROM b
), cells AS (
  SELECT bucket, row_key, 'order_id' AS qualifier, oid AS value FROM k
  UNION ALL SELECT bucket, row_key, 'create_time', create_time FROM k
  UNION ALL SELECT bucket, row_key, 'amount', printf('%.2f', final_total_amount) FROM k WHERE final_total_amount IS NOT NULL
  UNION ALL SELECT bucket, row_key, 'status', order_status FROM k
)
SELECT DISTINCT ON (row_key, qualifier) bucket, row_key, qualifier, value FROM cells WHERE value IS NOT NULL
