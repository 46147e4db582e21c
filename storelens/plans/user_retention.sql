-- Cohorts first seen 1 to 7 days before 2026-04-14 and their users active on it.
WITH a AS (
  SELECT DISTINCT json_extract_string(log, '$.common.uid') AS uid,
         CAST(make_timestamp(CAST(json_extract(log, '$.ts') AS BIGINT) * 1000) + INTERVAL 8 HOUR AS DATE) AS d
  FROM app_logs WHERE json_valid(log) AND json_type(log) = 'OBJECT' AND json_extract_string(log, '$.common.uid') IS NOT NULL
), u AS (SELECT uid, min(d) AS first, bool_or(d = DATE '2026-04-14') AS today FROM a GROUP BY uid),
c AS (SELECT CAST(DATE '2026-04-14' - CAST(k AS INTEGER) AS DATE) AS cd FROM range(1, 8) r(k))
SELECT '2026-04-14' AS dt, strftime(c.cd, '%Y-%m-%d') AS create_date, CAST(DATE '2026-04-14' - c.cd AS INTEGER) AS retention_day,
       count(u.uid) FILTER (WHERE u.today) AS retention_count, count(u.uid) AS new_user_count,
       CASE WHEN count(u.uid) > 0 THEN CAST(count(u.uid) FILTER (WHERE u.today) AS DOUBLE) / count(u.uid) ELSE 0.0 END AS retention_rate
FROM c LEFT JOIN u ON u.first = c.cd
GROUP BY c.cd
