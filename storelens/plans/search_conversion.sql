-- Searches per term that a product view or a payment followed in the same session, event by event.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
t AS (
  SELECT DISTINCT *, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE log_type IN ('search', 'home', 'product_list', 'login', 'product_detail', 'payment') AND trim(user_id, (SELECT c FROM ws)) <> ''
), e AS (
  SELECT user_id, log_type, keywords, make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS seen
  FROM t WHERE n > 0 AND n < 100000000000000000
), g AS (
  SELECT *, CAST(seen + INTERVAL 8 HOUR AS DATE) AS ds, row_number() OVER () AS rid FROM e WHERE seen >= TIMESTAMP '2019-12-31 16:00:00'
), b AS (
  SELECT *, coalesce(epoch_us(seen) - epoch_us(lag(seen) OVER (PARTITION BY user_id, ds ORDER BY seen)) > 7200000000, true) AS begins FROM g
), s AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id, ds ORDER BY seen RANGE UNBOUNDED PRECEDING) AS session FROM b
), f AS (
  SELECT *, max(seen) FILTER (WHERE log_type = 'product_detail') OVER w AS viewed, max(seen) FILTER (WHERE log_type = 'payment') OVER w AS paid
  FROM s WINDOW w AS (PARTITION BY user_id, ds, session)
), pieces AS (
  SELECT rid, seen, viewed, paid, unnest(CASE WHEN ltrim(keywords) LIKE '[%' AND json_valid(keywords) AND json_type(keywords) = 'ARRAY'
                                            THEN json_extract_string(keywords, '$[*]') ELSE string_split_regex(keywords, '[\s,，;；]+') END) AS piece
  FROM f WHERE log_type = 'search' AND keywords IS NOT NULL
), terms AS (
  SELECT DISTINCT rid, t, seen, viewed, paid FROM (SELECT *, trim(piece, (SELECT c FROM ws)) AS t FROM pieces)
  WHERE t IS NOT NULL AND length(t) BETWEEN 1 AND 20 AND NOT regexp_full_match(t, '[0-9]+')
    AND NOT contains(lower(t), 'http') AND NOT contains(t, '@')
    AND lower(t) NOT IN ('null', 'undefined', 'log_id', 'user_id', 'ts', 'log_type', 'opa', 'product_id', 'order_id',
                         'keywords', 'user_comment', 'device', 'network', 'gis', 'arrival_time')
)
SELECT t AS keyword, count(*) AS search_count, count(*) FILTER (WHERE viewed > seen) AS view_count, count(*) FILTER (WHERE paid > seen) AS payment_count,
       count(*) FILTER (WHERE paid > seen) / count(*) AS payment_rate
FROM terms GROUP BY t
