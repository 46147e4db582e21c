-- Search terms of search logs whose keywords text is a JSON array, per local
-- day of the integer-read time (below 1e12 seconds, else milliseconds).
WITH s AS (
  SELECT TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n, keywords FROM click_logs
  WHERE log_type = 'search' AND keywords IS NOT NULL AND ltrim(keywords) LIKE '[%'
    AND json_valid(keywords) AND json_type(keywords) = 'ARRAY'
), terms AS (
  SELECT trunc(n) AS w, regexp_replace(k, '^\s+|\s+$', '', 'g') AS keyword
  FROM s, unnest(json_extract_string(keywords, '$[*]')) AS u(k)
  WHERE n IS NOT NULL AND abs(n) < 100000000000000000
)
SELECT CAST(make_timestamp(CAST(CASE WHEN w < 1000000000000 THEN w * 1000000 ELSE w * 1000 END AS BIGINT)) + INTERVAL 8 HOUR AS DATE) AS ds,
       keyword, count(*) AS search_count
FROM terms WHERE keyword IS NOT NULL AND keyword <> ''
GROUP BY ALL
