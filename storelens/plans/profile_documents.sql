-- One JSON document per user profile: _id is the user, dates as yyyy-MM-dd
-- and the last login time as ISO-8601 text in UTC.
SELECT p.user_id AS _id,
       to_json({'user_id': p.user_id, 'login_dates': list_transform(p.login_dates, lambda d: strftime(d, '%Y-%m-%d')),
                'login_days_count': p.login_days_count, 'has_purchase': p.has_purchase, 'has_search': p.has_search,
                'has_browse': p.has_browse, 'has_pageview': p.has_pageview, 'purchase_count': p.purchase_count,
                'search_count': p.search_count, 'browse_count': p.browse_count, 'total_events': p.total_events,
                'login_time_period': p.login_time_period,
                'last_login_time': strftime(p.last_login_time, '%Y-%m-%dT%H:%M:%S.%fZ'),
                'behavior_tags': p.behavior_tags})::VARCHAR AS doc
FROM (
WITH t AS (
  SELECT *, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE user_id IS NOT NULL AND trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), e AS (
  SELECT user_id, make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS et,
         coalesce(log_type = 'search' OR keywords IS NOT NULL, false) AS is_search,
         order_id IS NOT NULL AS is_purchase,
         coalesce(opa IN ('pageinfo', 'pageview'), false) AS is_pageview,
         coalesce(opa IN ('pageinfo', 'pageview') OR (opa = 'product' AND product_id IS NOT NULL), false) AS is_browse
  FROM t WHERE n > 0 AND n < 100000000000000000
), b AS (
  SELECT *, CAST(et + INTERVAL 8 HOUR AS DATE) AS d, hour(et + INTERVAL 8 HOUR) AS h FROM e
), p AS (
  SELECT *, CASE WHEN h >= 6 AND h < 12 THEN 'morning' WHEN h >= 12 AND h < 14 THEN 'noon'
                 WHEN h >= 14 AND h < 18 THEN 'afternoon' WHEN h >= 18 AND h < 22 THEN 'evening' ELSE 'night' END AS part
  FROM b
), parts AS (
  SELECT user_id, part, count(*) AS c FROM p GROUP BY user_id, part
), best AS (
  SELECT user_id, arg_min(part, (-c, part)) AS login_time_period FROM parts GROUP BY user_id
), agg AS (
  SELECT user_id, list(DISTINCT d ORDER BY d) AS login_dates, bool_or(is_purchase) AS has_purchase, bool_or(is_search) AS has_search,
         bool_or(is_browse) AS has_browse, bool_or(is_pageview) AS has_pageview,
         count(*) FILTER (WHERE is_purchase) AS purchase_count, count(*) FILTER (WHERE is_search) AS search_count,
         count(*) FILTER (WHERE is_browse) AS browse_count, count(*) AS total_events, max(et) AS last_login_time
  FROM p GROUP BY user_id
)
SELECT a.user_id, a.login_dates, CAST(len(a.login_dates) AS INTEGER) AS login_days_count, a.has_purchase, a.has_search, a.has_browse,
       a.has_pageview, a.purchase_count, a.search_count, a.browse_count, a.total_events, b.login_time_period, a.last_login_time,
       list_filter([CASE WHEN a.has_purchase THEN 'active_buyer' END, CASE WHEN a.has_search THEN 'frequent_searcher' END,
                    CASE WHEN a.has_browse THEN 'active_browser' END,
                    CASE WHEN len(a.login_dates) >= 7 THEN 'loyal_user' WHEN len(a.login_dates) >= 3 THEN 'regular_user' ELSE 'new_user' END],
                   lambda x: x IS NOT NULL) AS behavior_tags
FROM agg a JOIN best b ON b.user_id = a.user_id
) p
