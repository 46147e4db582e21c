-- Board and currency pairs never quoted, or last quoted at least 24 hours
-- before 2026-04-15 00:00 UTC+8 (a quote needs a non-null buy rate).
WITH s AS (
  SELECT feed, polled_at, payload FROM rate_snapshots
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'
), q AS (
  SELECT feed, polled_at, json_extract_string(e, '$.currencyCode') AS currency, TRY_CAST(json_extract(e, '$.buyRate') AS DOUBLE) AS buy
  FROM s, unnest(json_extract(payload, '$.data[*]')) AS u(e)
), keys AS (
  SELECT f.feed, c.currency FROM (SELECT DISTINCT feed FROM rate_snapshots) f, (SELECT DISTINCT currency FROM q WHERE currency IS NOT NULL) c
), last AS (
  SELECT feed, currency, max(polled_at) AS last_quoted FROM q
  WHERE buy IS NOT NULL AND polled_at <= TIMESTAMPTZ '2026-04-14 16:00:00+00' GROUP BY feed, currency
)
SELECT k.feed, k.currency, l.last_quoted FROM keys k LEFT JOIN last l ON l.feed = k.feed AND l.currency = k.currency
WHERE l.last_quoted IS NULL OR l.last_quoted <= TIMESTAMPTZ '2026-04-13 16:00:00+00'
