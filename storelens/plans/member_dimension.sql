-- Current member row: per user and column, the non-null value of the
-- snapshot/insert/update envelope with the largest seq among those where
-- that column is non-null.
WITH env AS (
  SELECT DISTINCT ON (seq) seq, op, after FROM change_feed
  WHERE source."table" = 'user_info' AND op IN ('r', 'c', 'u') AND after IS NOT NULL AND json_valid(after)
), rows AS (
  SELECT seq,
         json_extract_string(after, '$.user_id') AS user_id,
         json_extract_string(after, '$.uname') AS uname,
         json_extract_string(after, '$.birthday') AS birthday,
         TRY_CAST(json_extract(after, '$.age') AS INTEGER) AS age,
         json_extract_string(after, '$.constellation') AS constellation,
         json_extract_string(after, '$.gender') AS gender,
         json_extract_string(after, '$.year_best') AS year_best,
         json_extract_string(after, '$.address') AS address,
         json_extract_string(after, '$.phone_num') AS phone_num
  FROM env
)
SELECT user_id,
       arg_max(uname, seq) FILTER (WHERE uname IS NOT NULL) AS uname,
       arg_max(birthday, seq) FILTER (WHERE birthday IS NOT NULL) AS birthday,
       arg_max(age, seq) FILTER (WHERE age IS NOT NULL) AS age,
       arg_max(constellation, seq) FILTER (WHERE constellation IS NOT NULL) AS constellation,
       arg_max(gender, seq) FILTER (WHERE gender IS NOT NULL) AS gender,
       arg_max(year_best, seq) FILTER (WHERE year_best IS NOT NULL) AS year_best,
       arg_max(address, seq) FILTER (WHERE address IS NOT NULL) AS address,
       arg_max(phone_num, seq) FILTER (WHERE phone_num IS NOT NULL) AS phone_num
FROM rows WHERE user_id IS NOT NULL
GROUP BY user_id
