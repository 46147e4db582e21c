-- Top three SKUs per leaf category by cart quantity up to 2026-04-14.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM shop_actions),
per AS (
  SELECT sku_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS cart_num FROM a
  WHERE action_type = 'cart' AND CAST(timezone('UTC', action_time) + INTERVAL 8 HOUR AS DATE) <= DATE '2026-04-14'
  GROUP BY sku_id
), ranked AS (
  SELECT s.category1_id, s.category1_name, s.category2_id, s.category2_name, s.category3_id, s.category3_name,
         per.sku_id, s.sku_name, per.cart_num,
         row_number() OVER (PARTITION BY s.category3_id ORDER BY per.cart_num DESC, per.sku_id) AS rk
  FROM per JOIN sku_info s ON s.id = per.sku_id
)
SELECT '2026-04-14' AS dt, category1_id, category1_name, category2_id, category2_name, category3_id, category3_name,
       sku_id, sku_name, cart_num, CAST(rk AS INTEGER) AS rk
FROM ranked WHERE rk <= 3
