-- Per on-sale SKU: paid sales and units, refunds and distinct cart and
-- favourite users, each fact table counted once per id.
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info),
d AS (SELECT DISTINCT ON (id) * FROM order_detail),
a AS (SELECT DISTINCT ON (action_id) * FROM shop_actions),
sales AS (
  SELECT d.sku_id, sum(d.split_total_amount) AS sale_amount, sum(d.sku_num) AS sale_count
  FROM d JOIN o ON o.id = d.order_id WHERE o.order_status = '1002' GROUP BY d.sku_id
),
refunds AS (SELECT sku_id, sum(amount) AS refund_amount FROM a WHERE action_type = 'refund' AND status = '0701' GROUP BY sku_id),
carts AS (SELECT sku_id, count(DISTINCT user_id) AS cart_count FROM a WHERE action_type = 'cart' GROUP BY sku_id),
favors AS (SELECT sku_id, count(DISTINCT user_id) AS favor_count FROM a WHERE action_type = 'favor' GROUP BY sku_id)
SELECT s.id AS sku_id, s.sku_name, s.category3_id, s.category3_name,
       CAST(coalesce(sales.sale_amount, 0) AS DECIMAL(16, 2)) AS sale_amount,
       CAST(coalesce(sales.sale_count, 0) AS BIGINT) AS sale_count,
       CAST(coalesce(refunds.refund_amount, 0) AS DECIMAL(16, 2)) AS refund_amount,
       CAST(coalesce(carts.cart_count, 0) AS BIGINT) AS cart_count,
       CAST(coalesce(favors.favor_count, 0) AS BIGINT) AS favor_count,
       '20260414' AS ds
FROM sku_info s
LEFT JOIN sales ON sales.sku_id = s.id LEFT JOIN refunds ON refunds.sku_id = s.id
LEFT JOIN carts ON carts.sku_id = s.id LEFT JOIN favors ON favors.sku_id = s.id
WHERE s.is_sale = 1
