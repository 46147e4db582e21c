-- The comment table after all changes: the last applicable envelope of each id, unless it deletes the row.
WITH env AS (
  SELECT DISTINCT ON (seq) seq, op, CASE WHEN op = 'd' THEN "before" WHEN op IN ('r', 'c', 'u') THEN "after" END AS image
  FROM change_feed WHERE source."table" = 'user_comment'
), applicable AS (
  SELECT seq, op, image, TRY_CAST(json_extract_string(image, '$.id') AS BIGINT) AS id
  FROM env
  WHERE json_valid(image) AND json_type(image) = 'OBJECT' AND regexp_full_match(json_extract_string(image, '$.id'), '-?[0-9]+')
), last AS (
  SELECT * FROM applicable QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, json_extract_string(image, '$.order_id') AS order_id, json_extract_string(image, '$.user_id') AS user_id,
       json_extract_string(image, '$.user_comment') AS user_comment,
       -- a number keeps the digits it is written with
       CASE WHEN json_type(image, '$.total_amount') = 'VARCHAR' THEN json_extract_string(image, '$.total_amount')
            ELSE nullif(regexp_extract(image, '"total_amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '') END AS total_amount,
       json_extract_string(image, '$.ds') AS ds, TRY_CAST(json_extract_string(image, '$.ts') AS BIGINT) AS ts, seq
FROM last WHERE op <> 'd'
