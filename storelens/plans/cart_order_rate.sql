-- Share of distinct carted (user, SKU) pairs that the same user ordered.
WITH req AS (
  SELECT DISTINCT user_id, sku_id FROM shop_actions WHERE action_type = 'cart' AND user_id IS NOT NULL AND sku_id IS NOT NULL
), ord AS (
  SELECT DISTINCT o.user_id, d.sku_id FROM order_detail d JOIN order_info o ON o.id = d.order_id
), acc AS (SELECT r.* FROM req r WHERE EXISTS (SELECT 1 FROM ord WHERE ord.user_id = r.user_id AND ord.sku_id = r.sku_id))
SELECT CAST(CASE WHEN (SELECT count(*) FROM req) = 0 THEN 0
            ELSE round(CAST((SELECT count(*) FROM acc) AS DECIMAL(38, 10)) / (SELECT count(*) FROM req), 2) END AS DECIMAL(10, 2)) AS rate
