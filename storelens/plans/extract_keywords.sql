-- Sorted distinct valid search terms of each click log from its keyword
-- field (a JSON array, or text split on white space, commas and semicolons)
-- and its comment text (split on white space and ASCII punctuation, pieces of
-- 2 to 10 characters).
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
l AS (SELECT row_number() OVER () AS rid, log_id, user_id, keywords, user_comment FROM click_logs),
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
SELECT l.log_id, l.user_id, coalesce(list(t.t ORDER BY t.t) FILTER (WHERE t.t IS NOT NULL), []) AS keywords
FROM l LEFT JOIN terms t ON t.rid = l.rid
GROUP BY l.rid, l.log_id, l.user_id
