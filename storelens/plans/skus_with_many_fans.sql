-- SKUs favoured by at least five distinct users, cancelled favourites included.
SELECT sku_id, count(DISTINCT user_id) AS num FROM shop_actions
WHERE action_type = 'favor' AND sku_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY sku_id HAVING count(DISTINCT user_id) >= 5
