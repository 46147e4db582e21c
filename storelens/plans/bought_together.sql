-- Ordered pairs of products that share two orders or more.
WITH i AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE sku_id IS NOT NULL),
n AS (SELECT sku_id, count(*) AS orders FROM i GROUP BY sku_id),
p AS (SELECT a.sku_id, b.sku_id AS companion_sku_id, count(*) AS order_count FROM i a JOIN i b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL HAVING count(*) >= 2)
SELECT p.sku_id, p.companion_sku_id, p.order_count, p.order_count / a.orders AS confidence,
       (p.order_count / a.orders) / (b.orders / (SELECT count(DISTINCT order_id) FROM i)) AS lift
FROM p JOIN n a ON a.sku_id = p.sku_id JOIN n b ON b.sku_id = p.companion_sku_id
