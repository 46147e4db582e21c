-- Partition bucket of each member: the Java string hash of the user id
-- (h = 31*h + unit over its characters, modulo 2^32, read as signed), its
-- absolute value modulo 100, as pt=NN.
WITH env AS (
  SELECT DISTINCT ON (seq) seq, after FROM change_feed
  WHERE source."table" = 'user_info' AND op IN ('r', 'c', 'u') AND after IS NOT NULL AND json_valid(after)
), ids AS (SELECT DISTINCT json_extract_string(after, '$.user_id') AS user_id FROM env WHERE json_extract_string(after, '$.user_id') IS NOT NULL),
h AS (
  SELECT user_id,
         list_reduce([CAST(0 AS BIGINT)] || list_transform(string_split(user_id, ''), lambda ch: CAST(unicode(ch) AS BIGINT)),
                     lambda acc, u: (acc * 31 + u) % 4294967296) AS u32
  FROM ids
), s AS (SELECT user_id, CASE WHEN u32 >= 2147483648 THEN u32 - 4294967296 ELSE u32 END AS signed FROM h)
SELECT user_id, CAST(CASE WHEN signed = -2147483648 THEN 0 ELSE abs(signed) % 100 END AS INTEGER) AS bucket,
       'pt=' || lpad(CAST(CASE WHEN signed = -2147483648 THEN 0 ELSE abs(signed) % 100 END AS VARCHAR), 2, '0') AS pt
FROM s
