-- Search-term counts per five-minute arrival window (epoch aligned), with the UTC+8 event day.
WITH s AS (
  SELECT arrival_time, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n, keywords FROM click_logs
  WHERE log_type = 'search' AND keywords IS NOT NULL AND ltrim(keywords) LIKE '[%'
    AND json_valid(keywords) AND json_type(keywords) = 'ARRAY'
), terms AS (
  SELECT arrival_time, trunc(n) AS w, regexp_replace(k, '^\s+|\s+$', '', 'g') AS keyword
  FROM s, unnest(json_extract_string(keywords, '$[*]')) AS u(k)
  WHERE n IS NOT NULL AND abs(n) < 100000000000000000
), b AS (
  SELECT make_timestamp(CAST(floor(epoch_us(arrival_time) / 300000000) * 300000000 AS BIGINT)) AS window_start,
         CAST(make_timestamp(CAST(CASE WHEN w < 1000000000000 THEN w * 1000000 ELSE w * 1000 END AS BIGINT)) + INTERVAL 8 HOUR AS DATE) AS ds,
         keyword
  FROM terms WHERE keyword IS NOT NULL AND keyword <> ''
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, ds, keyword, count(*) AS search_count FROM b GROUP BY ALL
