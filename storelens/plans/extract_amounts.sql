-- Amount of each accepted comment: a numeric field as is, a text field
-- reduced to digits and dots when that reads as a plain decimal, else the
-- first in-range value of an ordered pattern cascade over the comment text
-- (each pattern's first match only), else the first standalone 3-5 digit
-- number in range, else 0; truncated to an integer.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
env AS (SELECT DISTINCT ON (seq) seq, op, after FROM change_feed WHERE source."table" = 'user_comment'),
acc AS (
  SELECT seq, json_extract_string(after, '$.user_comment') AS text,
         json_type(after, '$.total_amount') AS ftype, json_extract_string(after, '$.total_amount') AS ftext
  FROM env
  WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL AND json_valid(after) AND json_type(after) = 'OBJECT'
    AND json_extract_string(after, '$.user_comment') IS NOT NULL
    AND trim(json_extract_string(after, '$.user_comment'), (SELECT c FROM ws)) <> ''
    AND TRY_CAST(json_extract(after, '$.id') AS BIGINT) IS NOT NULL
    AND json_extract_string(after, '$.user_id') IS NOT NULL
), field AS (
  SELECT seq, text,
         CASE WHEN ftype IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(ftext AS DOUBLE)
              WHEN ftype = 'VARCHAR' AND regexp_full_match(regexp_replace(trim(ftext, (SELECT c FROM ws)), '[^0-9.]', '', 'g'), '[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_replace(trim(ftext, (SELECT c FROM ws)), '[^0-9.]', '', 'g') AS DOUBLE) END AS f
  FROM acc
), pats AS (
  SELECT seq, f,
         TRY_CAST(replace(regexp_extract(text, '([0-9]{1,10}[.,]?[0-9]{0,2})\s*(?:元|块|人民币|RMB|¥)', 1), ',', '') AS DOUBLE) AS p1,
         TRY_CAST(replace(regexp_extract(text, '价格.*?([0-9]{1,10}[.,]?[0-9]{0,2})', 1), ',', '') AS DOUBLE) AS p2,
         TRY_CAST(replace(regexp_extract(text, '花了.*?([0-9]{1,10}[.,]?[0-9]{0,2})', 1), ',', '') AS DOUBLE) AS p3,
         TRY_CAST(replace(regexp_extract(text, '买.*?([0-9]{1,10}[.,]?[0-9]{0,2})', 1), ',', '') AS DOUBLE) AS p4,
         -- standalone numbers are maximal runs of letters, digits and underscores made of 3-5 ASCII digits
         list_filter(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}_]+'), lambda w: regexp_full_match(w, '[0-9]{3,5}')) AS nums
  FROM field
), chosen AS (
  SELECT seq,
         coalesce(f,
                  CASE WHEN p1 BETWEEN 100 AND 100000 THEN p1 END,
                  CASE WHEN p2 BETWEEN 100 AND 100000 THEN p2 END,
                  CASE WHEN p3 BETWEEN 100 AND 100000 THEN p3 END,
                  CASE WHEN p4 BETWEEN 100 AND 100000 THEN p4 END,
                  CASE WHEN CAST(nums[1] AS DOUBLE) BETWEEN 100 AND 100000 THEN CAST(nums[1] AS DOUBLE) END,
                  list_filter(list_transform(nums, lambda w: CAST(w AS DOUBLE)), lambda v: v BETWEEN 100 AND 100000)[1],
                  0.0) AS v
  FROM pats
)
SELECT seq, CASE WHEN abs(v) < 2147483648 THEN CAST(trunc(v) AS INTEGER) END AS total_amount FROM chosen
