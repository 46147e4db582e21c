-- All-time counts of search terms from JSON-array keywords of search logs.
WITH s AS (
  SELECT keywords FROM click_logs
  WHERE log_type = 'search' AND keywords IS NOT NULL AND ltrim(keywords) LIKE '[%'
    AND json_valid(keywords) AND json_type(keywords) = 'ARRAY'
), terms AS (
  SELECT regexp_replace(k, '^\s+|\s+$', '', 'g') AS keyword
  FROM s, unnest(json_extract_string(keywords, '$[*]')) AS u(k)
)
SELECT keyword, count(*) AS search_count FROM terms
WHERE keyword IS NOT NULL AND keyword <> ''
GROUP BY ALL
