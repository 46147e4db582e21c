-- Running profile at every fifth event of each user (event time, then log
-- id), with plain running window functions over each user's events.
WITH t AS (
  SELECT *, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE user_id IS NOT NULL AND trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), e AS (
  SELECT user_id, log_id, make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS et,
         CAST(coalesce(log_type = 'search' OR keywords IS NOT NULL, false) AS INTEGER) AS s,
         CAST(order_id IS NOT NULL AS INTEGER) AS p,
         CAST(coalesce(opa IN ('pageinfo', 'pageview') OR (opa = 'product' AND product_id IS NOT NULL), false) AS INTEGER) AS b
  FROM t WHERE n > 0 AND n < 100000000000000000
), f AS (
  SELECT *, CAST(et + INTERVAL 8 HOUR AS DATE) AS d, hour(et + INTERVAL 8 HOUR) AS h FROM e
), g AS (
  SELECT *, CASE WHEN h >= 6 AND h < 12 THEN 'morning' WHEN h >= 12 AND h < 14 THEN 'noon' WHEN h >= 14 AND h < 18 THEN 'afternoon'
                 WHEN h >= 18 AND h < 22 THEN 'evening' ELSE 'night' END AS part,
            CAST(lag(d) OVER (PARTITION BY user_id ORDER BY et, log_id) IS DISTINCT FROM d AS INTEGER) AS new_day
  FROM f
), r AS (
  SELECT user_id, et,
         row_number() OVER w AS event_number,
         sum(new_day) OVER w AS days, sum(p) OVER w AS purchase_count, sum(s) OVER w AS search_count, sum(b) OVER w AS browse_count,
         sum(CAST(part = 'afternoon' AS INTEGER)) OVER w AS n_afternoon, sum(CAST(part = 'evening' AS INTEGER)) OVER w AS n_evening,
         sum(CAST(part = 'morning' AS INTEGER)) OVER w AS n_morning, sum(CAST(part = 'night' AS INTEGER)) OVER w AS n_night,
         sum(CAST(part = 'noon' AS INTEGER)) OVER w AS n_noon
  FROM g
  WINDOW w AS (PARTITION BY user_id ORDER BY et, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT user_id, CAST(event_number AS BIGINT) AS event_number, CAST(days AS INTEGER) AS login_days_count,
       CAST(purchase_count AS BIGINT) AS purchase_count, CAST(search_count AS BIGINT) AS search_count, CAST(browse_count AS BIGINT) AS browse_count,
       CASE greatest(n_afternoon, n_evening, n_morning, n_night, n_noon)
            WHEN n_afternoon THEN 'afternoon' WHEN n_evening THEN 'evening' WHEN n_morning THEN 'morning'
            WHEN n_night THEN 'night' ELSE 'noon' END AS login_time_period,
       et AS last_login_time,
       list_filter([CASE WHEN purchase_count > 0 THEN 'active_buyer' END, CASE WHEN search_count > 0 THEN 'frequent_searcher' END,
                    CASE WHEN browse_count > 0 THEN 'active_browser' END,
                    CASE WHEN days >= 7 THEN 'loyal_user' WHEN days >= 3 THEN 'regular_user' ELSE 'new_user' END],
                   lambda x: x IS NOT NULL) AS behavior_tags
FROM r WHERE event_number % 5 = 0
