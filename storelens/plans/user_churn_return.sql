-- Users last active on 2026-04-07, and users active on 2026-04-14 after at least seven absent days.
WITH a AS (
  SELECT DISTINCT json_extract_string(log, '$.common.uid') AS uid,
         CAST(make_timestamp(CAST(json_extract(log, '$.ts') AS BIGINT) * 1000) + INTERVAL 8 HOUR AS DATE) AS d
  FROM app_logs WHERE json_valid(log) AND json_type(log) = 'OBJECT' AND json_extract_string(log, '$.common.uid') IS NOT NULL
), u AS (
  SELECT uid, max(d) AS last, max(d) FILTER (WHERE d < DATE '2026-04-14') AS before, bool_or(d = DATE '2026-04-14') AS today
  FROM a GROUP BY uid
)
SELECT '2026-04-14' AS dt,
       count(*) FILTER (WHERE last = DATE '2026-04-07') AS user_churn_count,
       count(*) FILTER (WHERE today AND before <= DATE '2026-04-06') AS user_back_count
FROM u
