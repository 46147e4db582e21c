-- Snapshots polled by 2026-04-15 00:00 UTC+8: total, boards covered, fresh within 24 hours, unreadable.
WITH s AS (SELECT * FROM rate_snapshots WHERE polled_at <= TIMESTAMPTZ '2026-04-14 16:00:00+00')
SELECT count(*) AS total_rows, count(DISTINCT feed) AS covered_feeds,
       count(*) FILTER (WHERE polled_at >= TIMESTAMPTZ '2026-04-13 16:00:00+00') AS fresh_rows,
       count(*) FILTER (WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) AS fallback_rows
FROM s
