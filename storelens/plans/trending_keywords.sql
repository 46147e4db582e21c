-- Top ten search terms of every two-minute arrival window (epoch aligned).
WITH s AS (
  SELECT arrival_time, keywords FROM click_logs
  WHERE log_type = 'search' AND keywords IS NOT NULL AND ltrim(keywords) LIKE '[%'
    AND json_valid(keywords) AND json_type(keywords) = 'ARRAY'
), terms AS (
  SELECT make_timestamp(CAST(floor(epoch_us(arrival_time) / 120000000) * 120000000 AS BIGINT)) AS window_start,
         regexp_replace(k, '^\s+|\s+$', '', 'g') AS keyword
  FROM s, unnest(json_extract_string(keywords, '$[*]')) AS u(k)
), c AS (
  SELECT window_start, keyword, count(*) AS search_count FROM terms WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY search_count DESC, keyword) AS rank FROM c
)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, CAST(rank AS INTEGER) AS rank, keyword, search_count
FROM r WHERE rank <= 10
