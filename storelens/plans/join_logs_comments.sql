-- Pairs of a click log (non-blank user, valid time) and an accepted comment
-- of the same user whose times are at most 180 seconds apart.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
t AS (
  SELECT user_id, log_id, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE user_id IS NOT NULL AND trim(user_id, (SELECT c FROM ws)) <> ''
), logs AS (
  SELECT user_id, log_id, make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS log_time
  FROM t WHERE n > 0 AND n < 100000000000000000
), env AS (SELECT DISTINCT ON (seq) seq, op, after FROM change_feed WHERE source."table" = 'user_comment'),
acc AS (
  SELECT seq, json_extract_string(after, '$.user_id') AS user_id, TRY_CAST(trim(json_extract_string(after, '$.ts')) AS DOUBLE) AS secs
  FROM env
  WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL AND json_valid(after) AND json_type(after) = 'OBJECT'
    AND json_extract_string(after, '$.user_comment') IS NOT NULL
    AND trim(json_extract_string(after, '$.user_comment'), (SELECT c FROM ws)) <> ''
    AND TRY_CAST(json_extract(after, '$.id') AS BIGINT) IS NOT NULL
    AND json_extract_string(after, '$.user_id') IS NOT NULL
), comments AS (
  SELECT seq, user_id, make_timestamp(CAST(floor(secs * 1000000) AS BIGINT)) AS comment_time FROM acc WHERE secs IS NOT NULL
)
SELECT l.user_id, l.log_id, l.log_time, c.seq, c.comment_time
FROM logs l JOIN comments c ON c.user_id = l.user_id
 AND abs(epoch_us(l.log_time) - epoch_us(c.comment_time)) <= 180000000
