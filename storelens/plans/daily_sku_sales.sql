-- Daily sales per SKU (local order date) with name, top category and brand.
WITH o AS (
  SELECT id, strftime(try_strptime(create_time, '%m/%d/%Y %H:%M:%S'), '%Y-%m-%d') AS dt
  FROM (SELECT DISTINCT ON (id) * FROM order_info)
  WHERE regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(create_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL
), l AS (SELECT DISTINCT ON (id) * FROM order_detail WHERE sku_id IS NOT NULL AND split_total_amount IS NOT NULL)
SELECT o.dt, l.sku_id, s.sku_name, s.category1_name, s.tm_name,
       CAST(sum(l.split_total_amount) AS DECIMAL(16, 2)) AS order_total_amount_1d
FROM l JOIN o ON o.id = l.order_id JOIN sku_info s ON s.id = l.sku_id
GROUP BY ALL
