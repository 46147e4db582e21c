-- Per readable snapshot with a data array: quotes, distinct currencies and
-- the first buy and sell rates of USD, EUR and JPY.
WITH s AS (
  SELECT snapshot_id, feed, polled_at, payload FROM rate_snapshots
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'
), q AS (
  SELECT snapshot_id, u.i, json_extract_string(u.e, '$.currencyCode') AS code,
         TRY_CAST(json_extract(u.e, '$.buyRate') AS DOUBLE) AS buy, TRY_CAST(json_extract(u.e, '$.sellRate') AS DOUBLE) AS sell
  FROM s, unnest(json_extract(payload, '$.data[*]')) WITH ORDINALITY AS u(e, i)
)
SELECT s.snapshot_id, s.feed, s.polled_at,
       CAST(json_array_length(payload, '$.data') AS INTEGER) AS quote_count,
       CAST((SELECT count(DISTINCT code) FROM q WHERE q.snapshot_id = s.snapshot_id) AS INTEGER) AS currency_count,
       (SELECT arg_min(buy, i) FROM q WHERE q.snapshot_id = s.snapshot_id AND code = 'USD') AS usd_buy,
       (SELECT arg_min(sell, i) FROM q WHERE q.snapshot_id = s.snapshot_id AND code = 'USD') AS usd_sell,
       (SELECT arg_min(buy, i) FROM q WHERE q.snapshot_id = s.snapshot_id AND code = 'EUR') AS eur_buy,
       (SELECT arg_min(sell, i) FROM q WHERE q.snapshot_id = s.snapshot_id AND code = 'EUR') AS eur_sell,
       (SELECT arg_min(buy, i) FROM q WHERE q.snapshot_id = s.snapshot_id AND code = 'JPY') AS jpy_buy,
       (SELECT arg_min(sell, i) FROM q WHERE q.snapshot_id = s.snapshot_id AND code = 'JPY') AS jpy_sell
FROM s
