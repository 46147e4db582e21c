-- Sessions (identical lines once) per channel over the last 1, 7 and 30 days up to 2026-04-14:
-- visitors, sessions, mean duration and pages, and the share of one-page sessions.
WITH l AS (SELECT DISTINCT log FROM app_logs),
p AS (
  SELECT json_extract_string(log, '$.common.sid') AS sid, json_extract_string(log, '$.common.mid') AS mid,
         json_extract_string(log, '$.common.ch') AS ch, TRY_CAST(json_extract(log, '$.page.during_time') AS BIGINT) AS during,
         CAST(json_extract(log, '$.ts') AS BIGINT) AS ts
  FROM l WHERE json_valid(log) AND json_type(log) = 'OBJECT' AND json_type(log, '$.page') = 'OBJECT'
    AND json_extract_string(log, '$.common.sid') IS NOT NULL
), s AS (
  SELECT sid, CAST(make_timestamp(min(ts) * 1000) + INTERVAL 8 HOUR AS DATE) AS sdate, arg_min(ch, (ts, ch)) AS channel,
         coalesce(sum(during), 0) / 1000.0 AS dur, count(*) AS pages
  FROM p GROUP BY sid
), periods AS (SELECT * FROM (VALUES (1), (7), (30)) t(n)),
tagged AS (SELECT s.*, periods.n FROM s JOIN periods ON s.sdate BETWEEN DATE '2026-04-14' - (periods.n - 1) AND DATE '2026-04-14'),
uv AS (
  SELECT t.n, t.channel, count(DISTINCT p.mid) AS uv FROM tagged t JOIN p ON p.sid = t.sid GROUP BY t.n, t.channel
)
SELECT '2026-04-14' AS dt, CAST(t.n AS INTEGER) AS recent_days, t.channel, CAST(coalesce(any_value(uv.uv), 0) AS BIGINT) AS uv_count,
       avg(t.dur) AS avg_duration_sec, avg(t.pages) AS avg_page_count, count(*) AS sv_count,
       CAST(count(*) FILTER (WHERE t.pages = 1) AS DOUBLE) / count(*) AS bounce_rate
FROM tagged t LEFT JOIN uv ON uv.n = t.n AND uv.channel IS NOT DISTINCT FROM t.channel
GROUP BY t.n, t.channel
