-- For 2026-03-15 (UTC+8): each user's distinct login seconds, distinct search
-- terms and distinct cleaned viewed products, from logs with a strict time.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
l0 AS (
  SELECT row_number() OVER () AS rid, log_id, user_id, keywords, user_comment, product_id, trim(ts) AS s FROM click_logs
  WHERE user_id IS NOT NULL AND trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), l AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{10}') THEN make_timestamp(CAST(s AS BIGINT) * 1000000)
                   WHEN regexp_full_match(s, '[0-9]{13}') THEN make_timestamp(CAST(s AS BIGINT) * 1000) END AS et
    FROM l0)
  WHERE CAST(et + INTERVAL 8 HOUR AS DATE) = DATE '2026-03-15'
),
kw AS (
  SELECT rid, unnest(CASE WHEN keywords IS NULL THEN []
                          WHEN ltrim(keywords) LIKE '[%' AND json_valid(keywords) AND json_type(keywords) = 'ARRAY'
                          THEN json_extract_string(keywords, '$[*]')
                          ELSE string_split_regex(keywords, '[\s,，;；]+') END) AS piece
  FROM l
), cm AS (
  SELECT rid, unnest(CASE WHEN user_comment IS NULL THEN [] ELSE string_split_regex(user_comment, '[\s!-/:-@\[-`{-~]+') END) AS piece
  FROM l
), pieces AS (
  SELECT rid, trim(piece, (SELECT c FROM ws)) AS t FROM kw
  UNION ALL
  SELECT rid, trim(piece, (SELECT c FROM ws)) FROM cm
  WHERE length(trim(piece, (SELECT c FROM ws))) BETWEEN 2 AND 10
), terms AS (
  SELECT DISTINCT rid, t FROM pieces
  WHERE t IS NOT NULL AND length(t) BETWEEN 1 AND 20 AND NOT regexp_full_match(t, '[0-9]+')
    AND NOT contains(lower(t), 'http') AND NOT contains(t, '@')
    AND lower(t) NOT IN ('null', 'undefined', 'log_id', 'user_id', 'ts', 'log_type', 'opa', 'product_id', 'order_id',
                         'keywords', 'user_comment', 'device', 'network', 'gis', 'arrival_time')
)
, pids AS (
  SELECT rid, CASE WHEN contains(p, 'shop.mall-example.test') THEN split_part(string_split(p, '/')[-1], '.', 1) ELSE p END AS pid
  FROM (SELECT rid, trim(regexp_replace(product_id, '[\r\n]', '', 'g'), (SELECT c FROM ws)) AS p FROM l WHERE product_id IS NOT NULL)
)
SELECT l.user_id,
       list(DISTINCT date_trunc('second', l.et) ORDER BY date_trunc('second', l.et)) AS login_time,
       CAST(count(DISTINCT date_trunc('second', l.et)) AS INTEGER) AS login_count,
       CAST((SELECT count(DISTINCT t.t) FROM terms t JOIN l l2 ON l2.rid = t.rid WHERE l2.user_id = l.user_id) AS INTEGER) AS search_count,
       CAST((SELECT count(DISTINCT p.pid) FROM pids p JOIN l l3 ON l3.rid = p.rid
             WHERE l3.user_id = l.user_id AND p.pid <> '' AND p.pid <> 'null') AS INTEGER) AS viewed_products_count
FROM l GROUP BY l.user_id
