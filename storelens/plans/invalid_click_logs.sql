-- Click logs failing validation, with the first failing check.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
t AS (SELECT *, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs),
e AS (SELECT *, n > 0 AND n < 100000000000000000 AS timed FROM t)
SELECT log_id, user_id, ts, log_type, opa,
       CASE WHEN log_id IS NULL OR trim(log_id, (SELECT c FROM ws)) = '' THEN 'missing_log_id'
            WHEN opa IS NULL OR trim(opa, (SELECT c FROM ws)) = '' THEN 'missing_action' ELSE 'invalid_ts' END AS reject_reason
FROM e
WHERE log_id IS NULL OR trim(log_id, (SELECT c FROM ws)) = '' OR opa IS NULL OR trim(opa, (SELECT c FROM ws)) = '' OR NOT coalesce(timed, false)
