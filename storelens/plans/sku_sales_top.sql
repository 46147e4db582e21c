-- The ten best-selling SKUs of 2026-03-20 (local order date).
WITH o AS (
  SELECT id, strftime(try_strptime(create_time, '%m/%d/%Y %H:%M:%S'), '%Y-%m-%d') AS dt
  FROM (SELECT DISTINCT ON (id) * FROM order_info)
  WHERE regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), l AS (SELECT DISTINCT ON (id) * FROM order_detail WHERE sku_id IS NOT NULL AND split_total_amount IS NOT NULL),
per AS (
  SELECT o.dt, l.sku_id, s.sku_name, s.category1_name, s.tm_name, CAST(sum(l.split_total_amount) AS DECIMAL(16, 2)) AS sales_amount
  FROM l JOIN o ON o.id = l.order_id JOIN sku_info s ON s.id = l.sku_id
  WHERE o.dt = '2026-03-20' GROUP BY ALL
)
SELECT dt, sku_id, sku_name, category1_name, tm_name, sales_amount,
       CAST(row_number() OVER (ORDER BY sales_amount DESC, sku_id) AS INTEGER) AS sales_rank
FROM per QUALIFY sales_rank <= 10
