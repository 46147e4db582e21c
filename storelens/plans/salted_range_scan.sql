-- Salted order cells of bucket 1 with epoch_ms within 2026-03-10 00:00:00 and
-- 2026-03-20 23:59:59 (UTC+8), pivoted back to rows.
WITH o AS (SELECT DISTINCT * FROM order_info),
t AS (
  SELECT *, CAST(id AS VARCHAR) AS oid, epoch_ms(try_strptime(create_time, '%m/%d/%Y %H:%M:%S') - INTERVAL 8 HOUR) AS ems
  FROM o WHERE regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(create_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL
), h AS (
  SELECT *, list_reduce([CAST(0 AS BIGINT)] || list_transform(string_split(oid, ''), lambda ch: CAST(unicode(ch) AS BIGINT)),
                        lambda acc, u: (acc * 31 + u) % 4294967296) AS u32
  FROM t
), k AS (
  SELECT 'hash_' || lpad(CAST(abs(CASE WHEN u32 >= 2147483648 THEN u32 - 4294967296 ELSE u32 END) % 4 AS VARCHAR), 2, '0') || '|'
           || CAST(ems AS VARCHAR) || '|' || oid AS row_key,
         abs(CASE WHEN u32 >= 2147483648 THEN u32 - 4294967296 ELSE u32 END) % 4 AS bucket, ems,
         oid, create_time, CASE WHEN final_total_amount IS NOT NULL THEN printf('%.2f', final_total_amount) END AS amount, order_status
  FROM h
)
SELECT DISTINCT row_key, oid AS order_id, create_time, amount, order_status AS status FROM k
WHERE bucket = 1 AND ems BETWEEN epoch_ms(TIMESTAMP '2026-03-09 16:00:00') AND epoch_ms(TIMESTAMP '2026-03-20 15:59:59')
