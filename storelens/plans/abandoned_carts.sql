-- Carted products without a later order line of the same user, a day or more after the last cart action.
WITH c AS (
  SELECT * FROM shop_actions
  WHERE action_type = 'cart' AND user_id IS NOT NULL AND sku_id IS NOT NULL AND action_time <= TIMESTAMP '2026-04-13 16:00:00'
  QUALIFY row_number() OVER (PARTITION BY user_id, sku_id ORDER BY action_time DESC, action_id DESC) = 1
)
SELECT c.user_id, c.sku_id, c.action_time AS carted_at, c.quantity, s.sku_name, s.price
FROM c JOIN sku_info s ON s.id = c.sku_id AND s.is_sale = 1
WHERE c.action_time <= TIMESTAMP '2026-04-12 16:00:00' AND NOT EXISTS (
  SELECT 1 FROM order_detail d JOIN order_info o ON o.id = d.order_id
  WHERE o.user_id = c.user_id AND d.sku_id = c.sku_id AND d.create_time >= c.action_time AND d.create_time <= TIMESTAMP '2026-04-13 16:00:00'
)
