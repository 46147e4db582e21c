-- Daily top ten search terms (integer-read time, UTC+8 day) and the overall top ten with a null day.
WITH s AS (
  SELECT TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n, keywords FROM click_logs
  WHERE log_type = 'search' AND keywords IS NOT NULL AND ltrim(keywords) LIKE '[%'
    AND json_valid(keywords) AND json_type(keywords) = 'ARRAY'
), terms AS (
  SELECT n, regexp_replace(k, '^\s+|\s+$', '', 'g') AS keyword
  FROM s, unnest(json_extract_string(keywords, '$[*]')) AS u(k)
), kept AS (SELECT * FROM terms WHERE keyword IS NOT NULL AND keyword <> ''),
daily AS (
  SELECT CAST(make_timestamp(CAST(CASE WHEN trunc(n) < 1000000000000 THEN trunc(n) * 1000000 ELSE trunc(n) * 1000 END AS BIGINT)) + INTERVAL 8 HOUR AS DATE) AS ds,
         keyword, count(*) AS search_count
  FROM kept WHERE n IS NOT NULL AND abs(n) < 100000000000000000 GROUP BY ALL
), total AS (SELECT CAST(NULL AS DATE) AS ds, keyword, count(*) AS search_count FROM kept GROUP BY keyword),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ds ORDER BY search_count DESC, keyword) AS rank FROM daily
  UNION ALL
  SELECT *, row_number() OVER (ORDER BY search_count DESC, keyword) AS rank FROM total
)
SELECT ds, CAST(rank AS INTEGER) AS rank, keyword, search_count FROM ranked WHERE rank <= 10
