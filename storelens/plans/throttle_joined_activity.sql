-- Throttled joined activity by a plain recursive chain: each user's first
-- joined pair (log time, then log id, then comment seq), then repeatedly the
-- first pair at least 600 seconds after the last kept one.
WITH RECURSIVE ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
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
, pairs AS (
  SELECT DISTINCT l.user_id, l.log_id, c.seq, l.log_time
  FROM logs l JOIN comments c ON c.user_id = l.user_id AND abs(epoch_us(l.log_time) - epoch_us(c.comment_time)) <= 180000000
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_time, log_id NULLS FIRST, seq) AS rn FROM pairs
), nxt AS (
  SELECT a.user_id, a.rn, min(b.rn) AS next_rn
  FROM ordered a LEFT JOIN ordered b ON b.user_id = a.user_id AND epoch_us(b.log_time) >= epoch_us(a.log_time) + 600000000
  GROUP BY a.user_id, a.rn
), kept AS (
  SELECT user_id, rn FROM ordered WHERE rn = 1
  UNION ALL
  SELECT n.user_id, n.next_rn FROM kept k JOIN nxt n ON n.user_id = k.user_id AND n.rn = k.rn WHERE n.next_rn IS NOT NULL
)
SELECT o.user_id, o.log_id, o.seq, o.log_time FROM ordered o JOIN kept k ON k.user_id = o.user_id AND k.rn = o.rn
