-- Each click log with a user, with its member row or the defaults for members never captured.
WITH env AS (
  SELECT DISTINCT ON (seq) seq, after FROM change_feed
  WHERE source."table" = 'user_info' AND op IN ('r', 'c', 'u') AND after IS NOT NULL AND json_valid(after)
), rows AS (
  SELECT seq, json_extract_string(after, '$.user_id') AS user_id, json_extract_string(after, '$.uname') AS uname,
         json_extract_string(after, '$.birthday') AS birthday, TRY_CAST(json_extract(after, '$.age') AS INTEGER) AS age,
         json_extract_string(after, '$.gender') AS gender, json_extract_string(after, '$.year_best') AS year_best
  FROM env
), m AS (
  SELECT user_id, arg_max(uname, seq) FILTER (WHERE uname IS NOT NULL) AS uname,
         arg_max(birthday, seq) FILTER (WHERE birthday IS NOT NULL) AS birthday,
         arg_max(age, seq) FILTER (WHERE age IS NOT NULL) AS age,
         arg_max(gender, seq) FILTER (WHERE gender IS NOT NULL) AS gender,
         arg_max(year_best, seq) FILTER (WHERE year_best IS NOT NULL) AS year_best
  FROM rows WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT l.log_id, l.user_id, m.user_id IS NOT NULL AS matched,
       CASE WHEN m.user_id IS NOT NULL THEN m.uname ELSE '用户_' || substring(l.user_id, 1, 8) END AS uname,
       CASE WHEN m.user_id IS NOT NULL THEN m.birthday ELSE '1990-01-01' END AS birthday,
       CASE WHEN m.user_id IS NOT NULL THEN m.age ELSE 30 END AS age,
       CASE WHEN m.user_id IS NOT NULL THEN m.gender ELSE '未知' END AS gender,
       CASE WHEN m.user_id IS NULL THEN '90后'
            WHEN m.year_best IS NULL OR trim(m.year_best, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN '90后'
            ELSE substring(m.year_best, 1, 2) || '后' END AS decade
FROM click_logs l LEFT JOIN m ON m.user_id = l.user_id
WHERE l.user_id IS NOT NULL
