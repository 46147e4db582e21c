-- Jumps between adjacent pages of each session on 2026-04-14 (identical lines once), exits included.
WITH l AS (
  SELECT DISTINCT log FROM app_logs
), p AS (
  SELECT json_extract_string(log, '$.common.sid') AS sid, CAST(json_extract(log, '$.ts') AS BIGINT) AS ts,
         json_extract_string(log, '$.page.page_id') AS source
  FROM l WHERE json_valid(log) AND json_type(log) = 'OBJECT' AND json_type(log, '$.page') = 'OBJECT'
    AND json_extract_string(log, '$.common.sid') IS NOT NULL
), d AS (
  SELECT * FROM p WHERE CAST(make_timestamp(ts * 1000) + INTERVAL 8 HOUR AS DATE) = DATE '2026-04-14'
), steps AS (
  SELECT source, lead(source) OVER (PARTITION BY sid ORDER BY ts, source) AS target FROM d
)
SELECT '2026-04-14' AS dt, source, target, count(*) AS path_count FROM steps GROUP BY source, target
