-- Distinct sessions per distinct user from 2026-03-16 (UTC+8) on.
WITH l AS (
  SELECT json_extract_string(log, '$.common.uid') AS uid, json_extract_string(log, '$.common.sid') AS sid,
         CAST(make_timestamp(CAST(json_extract(log, '$.ts') AS BIGINT) * 1000) + INTERVAL 8 HOUR AS DATE) AS d
  FROM app_logs WHERE json_valid(log) AND json_type(log) = 'OBJECT'
)
SELECT CAST(CASE WHEN count(DISTINCT uid) = 0 THEN 0
            ELSE round(CAST(count(DISTINCT sid) AS DECIMAL(38, 10)) / count(DISTINCT uid), 2) END AS DECIMAL(10, 2)) AS average_sessions_per_user
FROM l WHERE uid IS NOT NULL AND sid IS NOT NULL AND d >= DATE '2026-03-16'
