-- Versions of each member's row: null cells keep the earlier value, and a version begins where a value changes.
WITH env AS (
  SELECT DISTINCT ON (seq) seq, ts_ms, after FROM change_feed
  WHERE source."table" = 'user_info' AND op IN ('r', 'c', 'u') AND after IS NOT NULL AND json_valid(after)
), cells AS (
  SELECT seq, ts_ms, json_extract_string(after, '$.user_id') AS user_id,
         json_extract_string(after, '$.uname') AS uname,
         json_extract_string(after, '$.birthday') AS birthday,
         TRY_CAST(json_extract(after, '$.age') AS INTEGER) AS age,
         json_extract_string(after, '$.constellation') AS constellation,
         json_extract_string(after, '$.gender') AS gender,
         json_extract_string(after, '$.year_best') AS year_best,
         json_extract_string(after, '$.address') AS address,
         json_extract_string(after, '$.phone_num') AS phone_num
  FROM env
), filled AS (
  SELECT user_id, seq, ts_ms,
         last_value(uname IGNORE NULLS) OVER w AS uname,
         last_value(birthday IGNORE NULLS) OVER w AS birthday,
         last_value(age IGNORE NULLS) OVER w AS age,
         last_value(constellation IGNORE NULLS) OVER w AS constellation,
         last_value(gender IGNORE NULLS) OVER w AS gender,
         last_value(year_best IGNORE NULLS) OVER w AS year_best,
         last_value(address IGNORE NULLS) OVER w AS address,
         last_value(phone_num IGNORE NULLS) OVER w AS phone_num
  FROM cells WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), begun AS (
  SELECT *, row_number() OVER w = 1 OR row(uname, birthday, age, constellation, gender, year_best, address, phone_num) IS DISTINCT FROM lag(row(uname, birthday, age, constellation, gender, year_best, address, phone_num)) OVER w AS begins
  FROM filled WINDOW w AS (PARTITION BY user_id ORDER BY seq)
)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, uname, birthday, age, constellation, gender, year_best, address, phone_num,
       make_timestamp(ts_ms * 1000) AS valid_from, lead(make_timestamp(ts_ms * 1000)) OVER w AS valid_to
FROM begun WHERE begins
WINDOW w AS (PARTITION BY user_id ORDER BY seq)
