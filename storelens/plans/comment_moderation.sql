-- Moderation verdicts of accepted comments: brute-force word-list tiers,
-- block flag, ban days, the amount cascade and the fixed publishing fields.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
env AS (SELECT DISTINCT ON (seq) seq, op, after FROM change_feed WHERE source."table" = 'user_comment'),
acc AS (
  SELECT seq, json_extract_string(after, '$.user_comment') AS text, json_extract_string(after, '$.order_id') AS order_id,
         json_extract_string(after, '$.user_id') AS user_id, json_extract_string(after, '$.ds') AS ds,
         json_extract_string(after, '$.ts') AS ts,
         json_type(after, '$.total_amount') AS ftype, json_extract_string(after, '$.total_amount') AS ftext
  FROM env
  WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL AND json_valid(after) AND json_type(after) = 'OBJECT'
    AND json_extract_string(after, '$.user_comment') IS NOT NULL
    AND trim(json_extract_string(after, '$.user_comment'), (SELECT c FROM ws)) <> ''
    AND TRY_CAST(json_extract(after, '$.id') AS BIGINT) IS NOT NULL
    AND json_extract_string(after, '$.user_id') IS NOT NULL
), field AS (
  SELECT seq, text,
         CASE WHEN ftype IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(ftext AS DOUBLE)
              WHEN ftype = 'VARCHAR' AND regexp_full_match(regexp_replace(trim(ftext, (SELECT c FROM ws)), '[^0-9.]', '', 'g'), '[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_replace(trim(ftext, (SELECT c FROM ws)), '[^0-9.]', '', 'g') AS DOUBLE) END AS f
  FROM acc
), pats AS (
  SELECT seq, f,
         TRY_CAST(replace(regexp_extract(text, '([0-9]{1,10}[.,]?[0-9]{0,2})\s*(?:元|块|人民币|RMB|¥)', 1), ',', '') AS DOUBLE) AS p1,
         TRY_CAST(replace(regexp_extract(text, '价格.*?([0-9]{1,10}[.,]?[0-9]{0,2})', 1), ',', '') AS DOUBLE) AS p2,
         TRY_CAST(replace(regexp_extract(text, '花了.*?([0-9]{1,10}[.,]?[0-9]{0,2})', 1), ',', '') AS DOUBLE) AS p3,
         TRY_CAST(replace(regexp_extract(text, '买.*?([0-9]{1,10}[.,]?[0-9]{0,2})', 1), ',', '') AS DOUBLE) AS p4,
         -- standalone numbers are maximal runs of letters, digits and underscores made of 3-5 ASCII digits
         list_filter(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}_]+'), lambda w: regexp_full_match(w, '[0-9]{3,5}')) AS nums
  FROM field
), chosen AS (
  SELECT seq,
         coalesce(f,
                  CASE WHEN p1 BETWEEN 100 AND 100000 THEN p1 END,
                  CASE WHEN p2 BETWEEN 100 AND 100000 THEN p2 END,
                  CASE WHEN p3 BETWEEN 100 AND 100000 THEN p3 END,
                  CASE WHEN p4 BETWEEN 100 AND 100000 THEN p4 END,
                  CASE WHEN CAST(nums[1] AS DOUBLE) BETWEEN 100 AND 100000 THEN CAST(nums[1] AS DOUBLE) END,
                  list_filter(list_transform(nums, lambda w: CAST(w AS DOUBLE)), lambda v: v BETWEEN 100 AND 100000)[1],
                  0.0) AS v
  FROM pats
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
, verdict AS (
  SELECT a.seq, CASE f.top WHEN 1 THEN 'P0' WHEN 2 THEN 'P1' WHEN 3 THEN 'P2' ELSE 'CLEAN' END AS level,
         coalesce(f.found_words[1], '') AS keyword, CASE f.top WHEN 1 THEN 365 WHEN 2 THEN 60 ELSE 0 END AS ban_days
  FROM acc a LEFT JOIN found f ON f.seq = a.seq
)
SELECT a.seq, a.order_id, a.user_id, a.ds, a.ts, v.level <> 'CLEAN' AS is_insulting, a.text AS user_comment,
       'realtime_v3' AS db, 'dbo' AS schema, 'oms_order_user_comment' AS "table", v.level AS sensitive_level,
       v.level <> 'CLEAN' AS is_blocked, v.ban_days AS blacklist_duration_days, v.keyword AS triggered_keyword,
       'SENSITIVE_WORDS' AS keyword_source,
       CASE WHEN abs(c.v) < 2147483648 THEN CAST(trunc(c.v) AS INTEGER) END AS total_amount
FROM acc a JOIN verdict v ON v.seq = a.seq JOIN chosen c ON c.seq = a.seq
