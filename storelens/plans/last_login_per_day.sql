-- Each user's last event time of every local day (strict 10 or 13 digit times), newest first.
WITH t AS (
  SELECT user_id, trim(ts) AS s FROM click_logs
  WHERE user_id IS NOT NULL AND trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), e AS (
  SELECT user_id, CASE WHEN regexp_full_match(s, '[0-9]{10}') THEN make_timestamp(CAST(s AS BIGINT) * 1000000)
                       WHEN regexp_full_match(s, '[0-9]{13}') THEN make_timestamp(CAST(s AS BIGINT) * 1000) END AS et
  FROM t
), daily AS (
  SELECT user_id, max(et) AS last FROM e WHERE et IS NOT NULL GROUP BY user_id, CAST(et + INTERVAL 8 HOUR AS DATE)
)
SELECT user_id, list(last ORDER BY last DESC) AS login_time FROM daily GROUP BY user_id
