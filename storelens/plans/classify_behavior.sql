-- Behaviour flags and UTC+8 day part of each log with a user and a valid time.
WITH t AS (
  SELECT *, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE user_id IS NOT NULL AND trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), e AS (
  SELECT *, make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS event_time
  FROM t WHERE n > 0 AND n < 100000000000000000
)
SELECT log_id, user_id, event_time,
       coalesce(log_type = 'search' OR keywords IS NOT NULL, false) AS is_search,
       order_id IS NOT NULL AS is_purchase,
       coalesce(opa IN ('pageinfo', 'pageview'), false) AS is_pageview,
       coalesce(opa = 'product' AND product_id IS NOT NULL, false) AS is_product_view,
       coalesce(opa IN ('pageinfo', 'pageview') OR (opa = 'product' AND product_id IS NOT NULL), false) AS is_browse,
       coalesce(opa = 'click', false) AS is_click,
       coalesce(opa = 'cart', false) AS is_cart,
       CASE WHEN hour(event_time + INTERVAL 8 HOUR) >= 6 AND hour(event_time + INTERVAL 8 HOUR) < 12 THEN 'morning'
            WHEN hour(event_time + INTERVAL 8 HOUR) >= 12 AND hour(event_time + INTERVAL 8 HOUR) < 14 THEN 'noon'
            WHEN hour(event_time + INTERVAL 8 HOUR) >= 14 AND hour(event_time + INTERVAL 8 HOUR) < 18 THEN 'afternoon'
            WHEN hour(event_time + INTERVAL 8 HOUR) >= 18 AND hour(event_time + INTERVAL 8 HOUR) < 22 THEN 'evening'
            ELSE 'night' END AS day_part
FROM e
