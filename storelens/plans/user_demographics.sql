-- Gender and birth-decade labels per member of the merged member dimension.
WITH env AS (
  SELECT DISTINCT ON (seq) seq, after FROM change_feed
  WHERE source."table" = 'user_info' AND op IN ('r', 'c', 'u') AND after IS NOT NULL AND json_valid(after)
), rows AS (
  SELECT seq, json_extract_string(after, '$.user_id') AS user_id, json_extract_string(after, '$.gender') AS gender,
         json_extract_string(after, '$.year_best') AS year_best, json_extract_string(after, '$.birthday') AS birthday
  FROM env
), m AS (
  SELECT user_id, arg_max(gender, seq) FILTER (WHERE gender IS NOT NULL) AS gender,
         arg_max(year_best, seq) FILTER (WHERE year_best IS NOT NULL) AS year_best,
         arg_max(birthday, seq) FILTER (WHERE birthday IS NOT NULL) AS birthday
  FROM rows WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id,
       CASE WHEN gender = '0' THEN '女' WHEN gender = '1' THEN '男' WHEN gender = '2' THEN '其他'
            WHEN gender IN ('女', '男', '其他') THEN gender ELSE '未知' END AS gender,
       CASE WHEN year_best IS NULL OR trim(year_best, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN '90后'
            ELSE substring(year_best, 1, 2) || '后' END AS decade,
       CASE WHEN birthday IS NOT NULL AND length(birthday) >= 3 THEN substring(birthday, 1, 3) || '0年代' ELSE '' END AS decade_assoc
FROM m
