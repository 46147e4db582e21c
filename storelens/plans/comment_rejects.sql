-- Comment envelopes (one per seq) that cannot be moderated, with the first failing reason.
WITH env AS (SELECT DISTINCT ON (seq) seq, op, after FROM change_feed WHERE source."table" = 'user_comment'),
r AS (
  SELECT seq, op,
         CASE WHEN op NOT IN ('c', 'u', 'r') OR after IS NULL OR NOT json_valid(after) THEN 'op_not_accepted'
              WHEN json_type(after) <> 'OBJECT' THEN 'op_not_accepted'
              WHEN json_extract_string(after, '$.user_comment') IS NULL
                OR trim(json_extract_string(after, '$.user_comment'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'blank_comment'
              WHEN TRY_CAST(json_extract(after, '$.id') AS BIGINT) IS NULL THEN 'missing_id'
              WHEN json_extract_string(after, '$.user_id') IS NULL THEN 'missing_user'
         END AS reject_reason
  FROM env
)
SELECT seq, op, reject_reason FROM r WHERE reject_reason IS NOT NULL
