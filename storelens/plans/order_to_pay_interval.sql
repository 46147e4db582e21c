-- Mean seconds from order creation to first payment, for orders first paid on 2026-04-14 (UTC+8).
WITH a AS (SELECT DISTINCT ON (action_id) * FROM shop_actions),
pay AS (SELECT order_id, min(action_time) AS paid FROM a WHERE action_type = 'payment' AND order_id IS NOT NULL GROUP BY order_id),
o AS (
  SELECT id, try_strptime(create_time, '%m/%d/%Y %H:%M:%S') - INTERVAL 8 HOUR AS created
  FROM (SELECT DISTINCT ON (id) * FROM order_info)
  WHERE regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT '2026-04-14' AS dt,
       CAST(floor(avg((epoch_us(timezone('UTC', pay.paid)) - epoch_us(o.created)) / 1000000.0)) AS BIGINT) AS order_to_pay_interval_avg
FROM pay JOIN o ON o.id = pay.order_id
WHERE CAST(timezone('UTC', pay.paid) + INTERVAL 8 HOUR AS DATE) = DATE '2026-04-14' AND o.created IS NOT NULL
