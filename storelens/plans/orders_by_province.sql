-- Orders and amounts per province over the last 1, 7 and 30 days up to 2026-04-14.
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info),
dated AS (
  SELECT o.*, CAST(try_strptime(create_time, '%m/%d/%Y %H:%M:%S') AS DATE) AS d
  FROM o WHERE regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), periods AS (SELECT * FROM (VALUES (1), (7), (30)) p(n))
SELECT '2026-04-14' AS dt, CAST(p.n AS INTEGER) AS recent_days, o.province_id, v.province_name, v.area_code, v.iso_code,
       v.iso_3166_2 AS iso_code_3166_2, count(*) AS order_count,
       CAST(coalesce(sum(CAST(o.final_total_amount AS DECIMAL(16, 2))), 0) AS DECIMAL(16, 2)) AS order_total_amount
FROM dated o JOIN provinces v ON v.province_id = o.province_id
JOIN periods p ON o.d BETWEEN DATE '2026-04-14' - (p.n - 1) AND DATE '2026-04-14'
WHERE o.d IS NOT NULL
GROUP BY ALL
