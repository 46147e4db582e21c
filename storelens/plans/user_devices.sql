-- Each user's devices, one entry per (brand, model) as first seen, ordered by first-seen time.
WITH t AS (
  SELECT user_id, log_id, device, trim(ts) AS s FROM click_logs
  WHERE user_id IS NOT NULL AND trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '' AND device IS NOT NULL
), e AS (
  SELECT user_id, log_id, device.brand AS b, device.device AS d,
         CASE WHEN regexp_full_match(s, '[0-9]{10}') THEN make_timestamp(CAST(s AS BIGINT) * 1000000)
              WHEN regexp_full_match(s, '[0-9]{13}') THEN make_timestamp(CAST(s AS BIGINT) * 1000) END AS et
  FROM t
), firsts AS (
  SELECT user_id, b, d, min(et) AS first_time FROM e WHERE et IS NOT NULL GROUP BY user_id, b, d
)
SELECT user_id, list(coalesce(b, '') || ' ' || coalesce(d, '') ORDER BY first_time, coalesce(b, '') || ' ' || coalesce(d, '')) AS devices
FROM firsts GROUP BY user_id
