-- Flat and layered product reports side by side with null-safe match flags.
SELECT f.product_id, f.sale_amount AS flat_sale_amount, l.sale_amount AS layered_sale_amount,
       f.uv_count AS flat_uv_count, l.uv_count AS layered_uv_count,
       f.conversion_rate AS flat_conversion_rate, l.conversion_rate AS layered_conversion_rate,
       f.sale_amount IS NOT DISTINCT FROM l.sale_amount AS sale_amount_match,
       f.uv_count IS NOT DISTINCT FROM l.uv_count AS uv_count_match,
       f.conversion_rate IS NOT DISTINCT FROM l.conversion_rate AS conversion_rate_match
FROM (
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info),
d AS (SELECT DISTINCT ON (id) * FROM order_detail),
a AS (SELECT DISTINCT ON (action_id) * FROM shop_actions),
sales AS (
  SELECT d.sku_id, sum(d.split_total_amount) AS sale_amount, sum(d.sku_num) AS sale_count
  FROM d JOIN o ON o.id = d.order_id WHERE o.order_status = '1002' GROUP BY d.sku_id
),
refunds AS (SELECT sku_id, sum(amount) AS refund_amount FROM a WHERE action_type = 'refund' AND status = '0701' GROUP BY sku_id),
carts AS (SELECT sku_id, count(DISTINCT user_id) AS cart_count FROM a WHERE action_type = 'cart' GROUP BY sku_id),
favors AS (SELECT sku_id, count(DISTINCT user_id) AS favor_count FROM a WHERE action_type = 'favor' GROUP BY sku_id),
l AS (SELECT log FROM app_logs WHERE json_valid(log) AND json_type(log) = 'OBJECT'),
disp AS (
  SELECT json_extract_string(log, '$.common.mid') AS mid, unnest(json_extract(log, '$.displays[*]')) AS e
  FROM l WHERE json_type(log, '$.displays') = 'ARRAY'
), imp AS (
  SELECT TRY_CAST(json_extract_string(e, '$.item') AS BIGINT) AS sku_id, mid FROM disp
  WHERE json_extract_string(e, '$.item_type') = 'sku_id' AND regexp_full_match(json_extract_string(e, '$.item'), '[0-9]+')
), traffic AS (SELECT sku_id, count(DISTINCT mid) AS uv_count, count(*) AS pv_count FROM imp GROUP BY sku_id),
base AS (
  SELECT s.id AS product_id, s.sku_name AS product_name, s.category3_id, s.category3_name, s.price,
         CAST(coalesce(sales.sale_amount, 0) AS DECIMAL(16, 2)) AS sale_amount, CAST(coalesce(sales.sale_count, 0) AS BIGINT) AS sale_count,
         CAST(coalesce(traffic.uv_count, 0) AS BIGINT) AS uv_count, CAST(coalesce(traffic.pv_count, 0) AS BIGINT) AS pv_count,
         CAST(coalesce(carts.cart_count, 0) AS BIGINT) AS cart_count, CAST(coalesce(favors.favor_count, 0) AS BIGINT) AS favor_count,
         CAST(coalesce(refunds.refund_amount, 0) AS DECIMAL(16, 2)) AS refund_amount
  FROM sku_info s
  LEFT JOIN sales ON sales.sku_id = s.id LEFT JOIN traffic ON traffic.sku_id = s.id
  LEFT JOIN carts ON carts.sku_id = s.id LEFT JOIN favors ON favors.sku_id = s.id LEFT JOIN refunds ON refunds.sku_id = s.id
  WHERE s.is_sale = 1
)
SELECT product_id, product_name, category3_id, category3_name, sale_amount, sale_count, uv_count, pv_count, cart_count, favor_count,
       -- ratios rounded half up in integer arithmetic (decimal division would go through doubles)
       CAST(CASE WHEN uv_count > 0 THEN CAST((2 * CAST(sale_count AS HUGEINT) * 10000 + uv_count) // (2 * uv_count) AS DECIMAL(38, 0)) / 10000
            ELSE 0 END AS DECIMAL(10, 4)) AS conversion_rate,
       refund_amount,
       CAST(CASE WHEN sale_amount > 0 THEN CAST((2 * CAST(refund_amount * 100 AS HUGEINT) * 10000 + CAST(sale_amount * 100 AS HUGEINT))
                                                // (2 * CAST(sale_amount * 100 AS HUGEINT)) AS DECIMAL(38, 0)) / 10000
            ELSE 0 END AS DECIMAL(10, 4)) AS refund_rate,
       CAST(CASE WHEN sale_count > 0 THEN CAST((2 * CAST(sale_amount * 100 AS HUGEINT) + sale_count) // (2 * sale_count) AS DECIMAL(38, 0)) / 100
            ELSE price END AS DECIMAL(10, 2)) AS avg_price,
       '20260414' AS stat_date, '20260414' AS ds
FROM base
) f JOIN (
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info),
d AS (SELECT DISTINCT ON (id) * FROM order_detail),
a AS (SELECT DISTINCT ON (action_id) * FROM shop_actions),
sales AS (
  SELECT d.sku_id, sum(d.split_total_amount) AS sale_amount, sum(d.sku_num) AS sale_count
  FROM d JOIN o ON o.id = d.order_id WHERE o.order_status = '1002' GROUP BY d.sku_id
),
refunds AS (SELECT sku_id, sum(amount) AS refund_amount FROM a WHERE action_type = 'refund' AND status = '0701' GROUP BY sku_id),
carts AS (SELECT sku_id, count(DISTINCT user_id) AS cart_count FROM a WHERE action_type = 'cart' GROUP BY sku_id),
favors AS (SELECT sku_id, count(DISTINCT user_id) AS favor_count FROM a WHERE action_type = 'favor' GROUP BY sku_id),
l AS (SELECT log FROM app_logs WHERE json_valid(log) AND json_type(log) = 'OBJECT'),
disp AS (
  SELECT json_extract_string(log, '$.common.mid') AS mid, unnest(json_extract(log, '$.displays[*]')) AS e
  FROM l WHERE json_type(log, '$.displays') = 'ARRAY'
), imp AS (
  SELECT TRY_CAST(json_extract_string(e, '$.item') AS BIGINT) AS sku_id, mid FROM disp
  WHERE json_extract_string(e, '$.item_type') = 'sku_id' AND regexp_full_match(json_extract_string(e, '$.item'), '[0-9]+')
), traffic AS (SELECT sku_id, count(DISTINCT mid) AS uv_count, count(*) AS pv_count FROM imp GROUP BY sku_id),
base AS (
  SELECT s.id AS product_id, s.sku_name AS product_name, s.category3_id, s.category3_name, s.price,
         CAST(coalesce(sales.sale_amount, 0) AS DECIMAL(16, 2)) AS sale_amount, CAST(coalesce(sales.sale_count, 0) AS BIGINT) AS sale_count,
         CAST(coalesce(traffic.uv_count, 0) AS BIGINT) AS uv_count, CAST(coalesce(traffic.pv_count, 0) AS BIGINT) AS pv_count,
         CAST(coalesce(carts.cart_count, 0) AS BIGINT) AS cart_count, CAST(coalesce(favors.favor_count, 0) AS BIGINT) AS favor_count,
         CAST(coalesce(refunds.refund_amount, 0) AS DECIMAL(16, 2)) AS refund_amount
  FROM sku_info s
  LEFT JOIN sales ON sales.sku_id = s.id LEFT JOIN traffic ON traffic.sku_id = s.id
  LEFT JOIN carts ON carts.sku_id = s.id LEFT JOIN favors ON favors.sku_id = s.id LEFT JOIN refunds ON refunds.sku_id = s.id
  WHERE s.is_sale = 1
)
SELECT product_id, product_name, category3_id, category3_name, sale_amount, sale_count, uv_count, pv_count, cart_count, favor_count,
       -- ratios rounded half up in integer arithmetic (decimal division would go through doubles)
       CAST(CASE WHEN uv_count > 0 THEN CAST((2 * CAST(sale_count AS HUGEINT) * 10000 + uv_count) // (2 * uv_count) AS DECIMAL(38, 0)) / 10000
            ELSE 0 END AS DECIMAL(10, 4)) AS conversion_rate,
       refund_amount,
       CAST(CASE WHEN sale_amount > 0 THEN CAST((2 * CAST(refund_amount * 100 AS HUGEINT) * 10000 + CAST(sale_amount * 100 AS HUGEINT))
                                                // (2 * CAST(sale_amount * 100 AS HUGEINT)) AS DECIMAL(38, 0)) / 10000
            ELSE 0 END AS DECIMAL(10, 4)) AS refund_rate,
       CAST(CASE WHEN sale_count > 0 THEN CAST((2 * CAST(sale_amount * 100 AS HUGEINT) + sale_count) // (2 * sale_count) AS DECIMAL(38, 0)) / 100
            ELSE 0 END AS DECIMAL(10, 2)) AS avg_price,
       '20260414' AS stat_date, '20260414' AS ds
FROM base
) l ON l.product_id = f.product_id
