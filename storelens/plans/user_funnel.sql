-- Devices reaching each funnel page on 2026-04-14 (UTC+8), each step on its own.
WITH l AS (
  SELECT json_extract_string(log, '$.common.mid') AS mid, json_extract_string(log, '$.page.page_id') AS page,
         CAST(make_timestamp(CAST(json_extract(log, '$.ts') AS BIGINT) * 1000) + INTERVAL 8 HOUR AS DATE) AS d
  FROM app_logs WHERE json_valid(log) AND json_type(log) = 'OBJECT' AND json_type(log, '$.page') = 'OBJECT'
)
SELECT '2026-04-14' AS dt,
       count(DISTINCT mid) FILTER (WHERE page = 'home') AS home_count,
       count(DISTINCT mid) FILTER (WHERE page = 'good_detail') AS good_detail_count,
       count(DISTINCT mid) FILTER (WHERE page = 'cart') AS cart_count,
       count(DISTINCT mid) FILTER (WHERE page = 'trade') AS order_count,
       count(DISTINCT mid) FILTER (WHERE page = 'payment') AS payment_count
FROM l WHERE d = DATE '2026-04-14'
