-- Members last captured 30 days or more before 2026-04-15 00:00 (UTC+8).
WITH seen AS (
  SELECT json_extract_string(after, '$.user_id') AS user_id, make_timestamp(ts_ms * 1000) AS seen_at FROM change_feed
  WHERE source."table" = 'user_info' AND op IN ('r', 'c', 'u') AND after IS NOT NULL AND json_valid(after)
)
SELECT user_id, max(seen_at) AS last_refreshed FROM seen
WHERE user_id IS NOT NULL AND seen_at <= TIMESTAMP '2026-04-14 16:00:00'
GROUP BY user_id HAVING max(seen_at) <= TIMESTAMP '2026-03-15 16:00:00'
