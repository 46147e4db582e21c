-- Coupon uses on 2026-04-14 (UTC+8) per coupon: uses and distinct users.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM shop_actions)
SELECT '2026-04-14' AS dt, coupon_id, min(coupon_name) AS coupon_name, count(*) AS used_count,
       count(DISTINCT user_id) AS used_user_count
FROM a
WHERE action_type = 'coupon' AND CAST(timezone('UTC', action_time) + INTERVAL 8 HOUR AS DATE) = DATE '2026-04-14'
GROUP BY coupon_id
