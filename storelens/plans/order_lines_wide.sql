-- Every order line with its order, product, province and first payment.
WITH l AS (SELECT DISTINCT ON (id) * FROM order_detail), o AS (SELECT DISTINCT ON (id) * FROM order_info),
paid AS (SELECT order_id, min(action_time) AS paid_time FROM shop_actions WHERE action_type = 'payment' GROUP BY order_id)
SELECT l.id AS order_detail_id, l.order_id, o.user_id, o.order_status,
       CASE WHEN regexp_full_match(o.create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(o.create_time, '%m/%d/%Y %H:%M:%S') AS DATE) END AS order_date,
       o.province_id, v.province_name, l.sku_id, s.sku_name, s.category1_name, s.category2_name, s.category3_id, s.category3_name,
       s.tm_id, s.tm_name, l.sku_num, l.split_total_amount, p.paid_time
FROM l LEFT JOIN o ON o.id = l.order_id LEFT JOIN sku_info s ON s.id = l.sku_id
LEFT JOIN provinces v ON v.province_id = o.province_id LEFT JOIN paid p ON p.order_id = l.order_id
