-- Tiered word-list matches by brute force: every accepted comment text
-- tested against every cleaned word with a substring test; when nothing
-- matches, texts and words are lower-cased with full-width ASCII folded.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
env AS (SELECT DISTINCT ON (seq) seq, op, after FROM change_feed WHERE source."table" = 'user_comment'),
acc AS (
  SELECT seq, json_extract_string(after, '$.user_comment') AS text FROM env
  WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL AND json_valid(after) AND json_type(after) = 'OBJECT'
    AND json_extract_string(after, '$.user_comment') IS NOT NULL
    AND trim(json_extract_string(after, '$.user_comment'), (SELECT c FROM ws)) <> ''
    AND TRY_CAST(json_extract(after, '$.id') AS BIGINT) IS NOT NULL
    AND json_extract_string(after, '$.user_id') IS NOT NULL
), words AS (
  SELECT w AS word, max(l) AS level, CASE max(l) WHEN 'P0' THEN 1 WHEN 'P1' THEN 2 ELSE 3 END AS tier
  FROM (SELECT trim(word, (SELECT c FROM ws)) AS w, trim(level, (SELECT c FROM ws)) AS l FROM lexicon)
  WHERE w <> '' AND NOT starts_with(w, '#') AND l IN ('P0', 'P1', 'P2')
  GROUP BY w
), exact AS (
  SELECT a.seq, w.word, w.tier FROM acc a JOIN words w ON contains(a.text, w.word)
), folded AS (
  SELECT a.seq, w.word, w.tier FROM acc a JOIN words w
    ON contains(lower(translate(a.text, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ ')), lower(translate(w.word, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ ')))
  WHERE a.seq NOT IN (SELECT seq FROM exact)
), hits AS (SELECT * FROM exact UNION ALL SELECT * FROM folded),
found AS (SELECT seq, list(word ORDER BY tier, word) AS found_words, min(tier) AS top FROM hits GROUP BY seq)
SELECT a.seq,
       CASE f.top WHEN 1 THEN 'P0' WHEN 2 THEN 'P1' WHEN 3 THEN 'P2' ELSE 'CLEAN' END AS level,
       coalesce(f.found_words[1], '') AS keyword,
       coalesce(f.found_words, []) AS found_words,
       CASE f.top WHEN 1 THEN 365 WHEN 2 THEN 60 ELSE 0 END AS ban_days
FROM acc a LEFT JOIN found f ON f.seq = a.seq
