-- Top three SKUs per brand by favourites added on 2026-04-14 (not cancelled).
WITH a AS (SELECT DISTINCT ON (action_id) * FROM shop_actions),
per AS (
  SELECT a.sku_id, count(*) AS favor_count FROM a
  WHERE action_type = 'favor' AND NOT is_cancel
    AND CAST(timezone('UTC', action_time) + INTERVAL 8 HOUR AS DATE) = DATE '2026-04-14'
  GROUP BY a.sku_id
), ranked AS (
  SELECT s.tm_id, s.tm_name, per.sku_id, s.sku_name, per.favor_count,
         row_number() OVER (PARTITION BY s.tm_id ORDER BY per.favor_count DESC, per.sku_id) AS rk
  FROM per JOIN sku_info s ON s.id = per.sku_id
)
SELECT '2026-04-14' AS dt, tm_id, tm_name, sku_id, sku_name, favor_count, CAST(rk AS INTEGER) AS rk FROM ranked WHERE rk <= 3
