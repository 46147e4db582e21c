-- Each user's two preferred categories from exact matches of their distinct
-- search terms (most distinct matching terms first, ties by category),
-- with default pairs for users with no match or no terms.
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
, mapping AS (
  SELECT * FROM (VALUES ('休闲衫', '上装'), ('羽绒', '外套'), ('斜挎包', '配饰'), ('运动内衣', '运动服饰'), ('瑜伽服', '运动服饰'),
                        ('瑜伽裤', '运动服饰'), ('运动套装', '运动服饰'), ('背心', '运动服饰'), ('运动', '运动服饰'), ('瑜伽', '运动服饰'),
                        ('健身', '运动服饰')) m(term, category)
), users AS (
  SELECT l.user_id, count(t.t) > 0 AS has_terms FROM l LEFT JOIN terms t ON t.rid = l.rid
  WHERE l.user_id IS NOT NULL AND trim(l.user_id, (SELECT c FROM ws)) <> '' GROUP BY l.user_id
), uterms AS (SELECT DISTINCT l.user_id, t.t FROM l JOIN terms t ON t.rid = l.rid),
cats AS (
  SELECT u.user_id, m.category, count(*) AS n FROM uterms u JOIN mapping m ON m.term = u.t GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category) AS r FROM cats
), best AS (SELECT user_id, list(category ORDER BY r) AS c FROM ranked WHERE r <= 2 GROUP BY user_id)
SELECT u.user_id,
       CASE WHEN NOT u.has_terms THEN ['运动服饰', '瑜伽裤'] WHEN b.c IS NULL THEN ['运动服饰', '配饰'] ELSE b.c END AS categories
FROM users u LEFT JOIN best b ON b.user_id = u.user_id
