-- New and active users over the last 1, 7 and 30 days up to 2026-04-14.
WITH a AS (
  SELECT DISTINCT json_extract_string(log, '$.common.uid') AS uid,
         CAST(make_timestamp(CAST(json_extract(log, '$.ts') AS BIGINT) * 1000) + INTERVAL 8 HOUR AS DATE) AS d
  FROM app_logs WHERE json_valid(log) AND json_type(log) = 'OBJECT' AND json_extract_string(log, '$.common.uid') IS NOT NULL
), f AS (SELECT uid, min(d) AS first FROM a GROUP BY uid),
p AS (SELECT * FROM (VALUES (1), (7), (30)) t(n))
SELECT '2026-04-14' AS dt, CAST(p.n AS INTEGER) AS recent_days,
       (SELECT count(*) FROM f WHERE f.first BETWEEN DATE '2026-04-14' - (p.n - 1) AND DATE '2026-04-14') AS new_user_count,
       (SELECT count(DISTINCT uid) FROM a WHERE a.d BETWEEN DATE '2026-04-14' - (p.n - 1) AND DATE '2026-04-14') AS active_user_count
FROM p
