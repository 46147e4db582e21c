-- Orders, comments and abusive comments per product: every comment against every listed word.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
lines AS (
  WITH m AS (
    SELECT feed_offset, payload FROM order_feed
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  ), f AS (
    SELECT feed_offset, json_extract_string(payload, '$.id') AS id, json_extract_string(payload, '$.order_id') AS order_id,
           json_extract_string(payload, '$.user_id') AS user_id, json_extract_string(payload, '$.product_id') AS product_id,
           TRY_CAST(trim(json_extract_string(payload, '$.total_amount'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(18, 2)) AS total_amount,
           json_extract_string(payload, '$.op') AS op,
           TRY_CAST(trim(json_extract_string(payload, '$.ts'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38, 9)) AS n
    FROM m
  )
  SELECT id, arg_max(order_id, feed_offset) AS order_id, arg_max(user_id, feed_offset) AS user_id,
         arg_max(product_id, feed_offset) AS product_id, arg_max(total_amount, feed_offset) AS total_amount, arg_max(op, feed_offset) AS op,
         arg_max(CASE WHEN abs(n) < 100000000000000000 THEN make_timestamp(CAST(floor(CASE WHEN n < 100000000000 THEN n * 1000000 ELSE n * 1000 END) AS BIGINT)) END, feed_offset) AS event_time,
         max(feed_offset) AS feed_offset
  FROM f WHERE id IS NOT NULL AND trim(id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
  GROUP BY id
), comments AS (
  WITH env AS (
    SELECT DISTINCT ON (seq) seq, op, CASE WHEN op = 'd' THEN "before" WHEN op IN ('r', 'c', 'u') THEN "after" END AS image
    FROM change_feed WHERE source."table" = 'user_comment'
  ), applicable AS (
    SELECT seq, op, image, TRY_CAST(json_extract_string(image, '$.id') AS BIGINT) AS id
    FROM env
    WHERE json_valid(image) AND json_type(image) = 'OBJECT' AND regexp_full_match(json_extract_string(image, '$.id'), '-?[0-9]+')
  ), last AS (
    SELECT * FROM applicable QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
  )
  SELECT id, json_extract_string(image, '$.order_id') AS order_id, json_extract_string(image, '$.user_id') AS user_id,
         json_extract_string(image, '$.user_comment') AS user_comment,
         CASE WHEN json_type(image, '$.total_amount') = 'VARCHAR' THEN json_extract_string(image, '$.total_amount')
              ELSE nullif(regexp_extract(image, '"total_amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '') END AS total_amount,
         json_extract_string(image, '$.ds') AS ds, TRY_CAST(json_extract_string(image, '$.ts') AS BIGINT) AS ts, seq
  FROM last WHERE op <> 'd'
), cleaned AS (
  SELECT order_id, trim(replace(regexp_replace(product_id, '[\r\n]', '', 'g'), '\n', ''), (SELECT c FROM ws)) AS s FROM lines
), sold AS (
  SELECT DISTINCT order_id, CASE WHEN contains(s, 'shop.mall-example.test') THEN split_part(string_split(s, '/')[-1], '.', 1) ELSE s END AS product_id
  FROM cleaned WHERE trim(order_id, (SELECT c FROM ws)) <> ''
), words AS (
  SELECT DISTINCT trim(word, (SELECT c FROM ws)) AS w FROM lexicon
  WHERE trim(word, (SELECT c FROM ws)) <> '' AND NOT starts_with(trim(word, (SELECT c FROM ws)), '#') AND trim(level, (SELECT c FROM ws)) IN ('P0', 'P1', 'P2')
), plain AS (
  -- full-width forms count as the characters they stand for
  SELECT id, order_id, user_comment, lower(translate(user_comment, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ ')) AS folded
  FROM comments WHERE trim(user_comment, (SELECT c FROM ws)) <> ''
), judged AS (
  SELECT id, order_id, EXISTS (
    SELECT 1 FROM words WHERE contains(user_comment, w) OR contains(folded, lower(translate(w, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ ')))
  ) AS abusive
  FROM plain
)
SELECT product_id, count(DISTINCT s.order_id) AS order_count, count(DISTINCT j.order_id) AS commented_order_count, count(j.id) AS comment_count,
       count(*) FILTER (WHERE abusive) AS abusive_count, coalesce(count(*) FILTER (WHERE abusive) / nullif(count(j.id), 0), 0) AS abusive_rate
FROM sold s LEFT JOIN judged j ON j.order_id = s.order_id
WHERE product_id <> '' AND product_id <> 'null'
GROUP BY product_id
