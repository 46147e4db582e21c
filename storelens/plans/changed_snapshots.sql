-- Each board's first readable snapshot and every one whose content (the
-- payload without its timestamp, compared as typed values, so key order,
-- spacing and 1 versus 1.0 do not matter) differs from the previous one.
WITH s AS (
  SELECT snapshot_id, feed, polled_at,
         json_transform(payload, '{"data": [{"currencyCode": "VARCHAR", "buyRate": "DOUBLE", "sellRate": "DOUBLE"}], "update_time": "VARCHAR"}') AS content
  FROM rate_snapshots WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), w AS (
  SELECT *, lag(content) OVER (PARTITION BY feed ORDER BY polled_at, snapshot_id) AS prev,
         row_number() OVER (PARTITION BY feed ORDER BY polled_at, snapshot_id) AS rn
  FROM s
)
SELECT snapshot_id, feed, polled_at FROM w WHERE rn = 1 OR prev IS DISTINCT FROM content
