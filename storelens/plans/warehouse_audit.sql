-- Warehouse rows loaded twice, unreadable, in the wrong day or without their parent row, check by check.
WITH o AS (SELECT DISTINCT ON (id) *, try_strptime(create_time, '%m/%d/%Y %H:%M:%S') AS created FROM order_info),
d AS (SELECT DISTINCT ON (id) * FROM order_detail),
a AS (SELECT DISTINCT ON (action_id) * FROM shop_actions)
SELECT 'order_info' AS table_name, 'repeated_load' AS check_name, count(*) AS checked_count, count(*) - count(DISTINCT id) AS bad_count FROM order_info
UNION ALL SELECT 'order_detail', 'repeated_load', count(*), count(*) - count(DISTINCT id) FROM order_detail
UNION ALL SELECT 'shop_actions', 'repeated_load', count(*), count(*) - count(DISTINCT action_id) FROM shop_actions
UNION ALL SELECT 'order_info', 'bad_create_time', count(*), count(*) FILTER (WHERE created IS NULL) FROM o
UNION ALL SELECT 'order_info', 'wrong_day', count(*), count(*) FILTER (WHERE ds IS DISTINCT FROM strftime(created, '%Y%m%d')) FROM o WHERE created IS NOT NULL
UNION ALL SELECT 'order_info', 'missing_province', count(*), count(*) FILTER (WHERE province_id NOT IN (SELECT province_id FROM provinces)) FROM o WHERE province_id IS NOT NULL
UNION ALL SELECT 'order_detail', 'missing_order', count(*), count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM order_info)) FROM d WHERE order_id IS NOT NULL
UNION ALL SELECT 'order_detail', 'missing_sku', count(*), count(*) FILTER (WHERE sku_id NOT IN (SELECT id FROM sku_info)) FROM d WHERE sku_id IS NOT NULL
UNION ALL SELECT 'shop_actions', 'missing_order', count(*), count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM order_info)) FROM a WHERE order_id IS NOT NULL
UNION ALL SELECT 'shop_actions', 'missing_sku', count(*), count(*) FILTER (WHERE sku_id NOT IN (SELECT id FROM sku_info)) FROM a WHERE sku_id IS NOT NULL
