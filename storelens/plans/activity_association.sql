-- Activity snapshots kept per user by a recursive chain: the first, then
-- repeatedly the first at least 600 seconds after the last kept one.
WITH RECURSIVE snap AS (
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
t AS (
  SELECT user_id, log_id, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE user_id IS NOT NULL AND trim(user_id, (SELECT c FROM ws)) <> ''
), logs AS (
  SELECT user_id, log_id, make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS log_time
  FROM t WHERE n > 0 AND n < 100000000000000000
), env AS (SELECT DISTINCT ON (seq) seq, op, after FROM change_feed WHERE source."table" = 'user_comment'),
acc AS (
  SELECT seq, json_extract_string(after, '$.user_id') AS user_id, TRY_CAST(trim(json_extract_string(after, '$.ts')) AS DOUBLE) AS secs
  FROM env
  WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL AND json_valid(after) AND json_type(after) = 'OBJECT'
    AND json_extract_string(after, '$.user_comment') IS NOT NULL
    AND trim(json_extract_string(after, '$.user_comment'), (SELECT c FROM ws)) <> ''
    AND TRY_CAST(json_extract(after, '$.id') AS BIGINT) IS NOT NULL
    AND json_extract_string(after, '$.user_id') IS NOT NULL
), comments AS (
  SELECT seq, user_id, make_timestamp(CAST(floor(secs * 1000000) AS BIGINT)) AS comment_time FROM acc WHERE secs IS NOT NULL
)
, pairs AS (
  SELECT DISTINCT ON (l.user_id, l.log_id, c.seq, l.log_time) l.user_id, l.log_id, l.log_time, c.seq, c.comment_time
  FROM logs l JOIN comments c ON c.user_id = l.user_id AND abs(epoch_us(l.log_time) - epoch_us(c.comment_time)) <= 180000000
), attrs AS (
  SELECT DISTINCT ON (log_id, user_id, log_time) log_id, user_id, log_time, brand, model, pid FROM (
    SELECT log_id, user_id,
           make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS log_time,
           device.brand AS brand, device.device AS model,
           CASE WHEN p2 <> '' AND p2 <> 'null' THEN p2 END AS pid
    FROM (
      SELECT *, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n,
             CASE WHEN contains(p1, 'shop.mall-example.test') THEN split_part(string_split(p1, '/')[-1], '.', 1) ELSE p1 END AS p2
      FROM (SELECT *, trim(regexp_replace(product_id, '[\r\n]', '', 'g'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p1
            FROM click_logs)
    ) WHERE n > 0 AND n < 100000000000000000
  )
), v AS (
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
), rows AS (
  SELECT p.*, a.brand, a.model, a.pid, v.order_id AS comment_order_id, v.user_comment AS comment_text, v.ds AS comment_ds,
         v.sensitive_level AS comment_sensitive_level, v.triggered_keyword AS comment_trigger_keyword, v.total_amount AS comment_total_amount
  FROM pairs p LEFT JOIN attrs a ON a.log_id IS NOT DISTINCT FROM p.log_id AND a.user_id = p.user_id AND a.log_time = p.log_time
  LEFT JOIN v ON v.seq = p.seq
), flags AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY user_id, log_id ORDER BY log_time, log_id NULLS FIRST, seq) = 1 AS INTEGER) AS new_login,
         CAST(row_number() OVER (PARTITION BY user_id, brand, model ORDER BY log_time, log_id NULLS FIRST, seq) = 1 AS INTEGER) AS new_device,
         CASE WHEN pid IS NULL THEN 0 ELSE CAST(row_number() OVER (PARTITION BY user_id, pid ORDER BY log_time, log_id NULLS FIRST, seq) = 1 AS INTEGER) END AS new_product,
         CAST(row_number() OVER (PARTITION BY user_id, comment_order_id ORDER BY log_time, log_id NULLS FIRST, seq) = 1 AS INTEGER) AS new_order
  FROM rows
), run AS (
  SELECT *, sum(new_login) OVER w AS login_count, sum(new_device) OVER w AS device_count, sum(new_product) OVER w AS product_count,
         CAST(sum(CASE WHEN new_order = 1 THEN comment_total_amount ELSE 0 END) OVER w AS DOUBLE) AS total_consumption_amount
  FROM flags
  WINDOW w AS (PARTITION BY user_id ORDER BY log_time, log_id NULLS FIRST, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT user_id, log_id, seq, log_time, comment_time, CAST(login_count AS BIGINT) AS login_count, CAST(device_count AS BIGINT) AS device_count,
       CAST(product_count AS BIGINT) AS product_count, comment_order_id, comment_text, comment_ds, comment_sensitive_level,
       comment_trigger_keyword, comment_total_amount, total_consumption_amount,
       CASE WHEN total_consumption_amount < 500 THEN 'low' WHEN total_consumption_amount < 2000 THEN 'mid'
            WHEN total_consumption_amount < 5000 THEN 'high' ELSE 'premium' END AS consumption_level,
       strftime(log_time + INTERVAL 8 HOUR, '%Y-%m-%d') AS ds
FROM run
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_time, log_id NULLS FIRST, seq) AS rn FROM snap
), nxt AS (
  SELECT a.user_id, a.rn, min(b.rn) AS next_rn
  FROM ordered a LEFT JOIN ordered b ON b.user_id = a.user_id AND epoch_us(b.log_time) >= epoch_us(a.log_time) + 600000000
  GROUP BY a.user_id, a.rn
), kept AS (
  SELECT user_id, rn FROM ordered WHERE rn = 1
  UNION ALL
  SELECT n.user_id, n.next_rn FROM kept k JOIN nxt n ON n.user_id = k.user_id AND n.rn = k.rn WHERE n.next_rn IS NOT NULL
)
SELECT o.* EXCLUDE (rn) FROM ordered o JOIN kept k ON k.user_id = o.user_id AND k.rn = o.rn
