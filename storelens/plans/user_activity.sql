-- Click logs (non-blank user, strict time) and accepted comments shaped to
-- one activity table with a day and a partition tag.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
l AS (
  SELECT user_id, log_id, trim(ts) AS s FROM click_logs
  WHERE user_id IS NOT NULL AND trim(user_id, (SELECT c FROM ws)) <> ''
), le AS (
  SELECT user_id, log_id,
         CASE WHEN regexp_full_match(s, '[0-9]{10}') THEN make_timestamp(CAST(s AS BIGINT) * 1000000)
              WHEN regexp_full_match(s, '[0-9]{13}') THEN make_timestamp(CAST(s AS BIGINT) * 1000) END AS et
  FROM l
), env AS (SELECT DISTINCT ON (seq) seq, op, after FROM change_feed WHERE source."table" = 'user_comment'),
acc AS (
  SELECT seq, json_extract_string(after, '$.user_id') AS user_id, json_extract_string(after, '$.ds') AS ds,
         TRY_CAST(trim(json_extract_string(after, '$.ts')) AS DOUBLE) AS secs
  FROM env
  WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL AND json_valid(after) AND json_type(after) = 'OBJECT'
    AND json_extract_string(after, '$.user_comment') IS NOT NULL
    AND trim(json_extract_string(after, '$.user_comment'), (SELECT c FROM ws)) <> ''
    AND TRY_CAST(json_extract(after, '$.id') AS BIGINT) IS NOT NULL
    AND json_extract_string(after, '$.user_id') IS NOT NULL
)
SELECT user_id, strftime(et + INTERVAL 8 HOUR, '%Y-%m-%d') AS ds, 'log' AS data_type, et AS event_time, log_id AS ref,
       user_id || '|' || strftime(et + INTERVAL 8 HOUR, '%Y-%m-%d') AS pt
FROM le WHERE et IS NOT NULL
UNION ALL
SELECT user_id, substring(ds, 1, 10), 'comment', make_timestamp(CAST(floor(secs * 1000000) AS BIGINT)), CAST(seq AS VARCHAR),
       concat_ws('|', user_id, substring(ds, 1, 10))
FROM acc
