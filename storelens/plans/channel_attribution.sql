-- Paid orders by the channel of their buyer's latest earlier visit.
WITH s AS (
  SELECT DISTINCT ON (id) id, user_id, final_total_amount AS amount, try_strptime(create_time, '%m/%d/%Y %H:%M:%S') - INTERVAL 8 HOUR AS created
  FROM order_info WHERE order_status = '1002'
), v AS (
  SELECT TRY_CAST(json_extract_string(log, '$.common.uid') AS BIGINT) AS user_id, json_extract_string(log, '$.common.ch') AS ch,
         make_timestamp(TRY_CAST(json_extract_string(log, '$.ts') AS BIGINT) * 1000) AS at
  FROM app_logs WHERE json_valid(log)
), j AS (
  SELECT s.id, s.user_id, s.amount, (SELECT v.ch FROM v WHERE v.user_id = s.user_id AND v.at <= s.created AND trim(v.ch) <> '' ORDER BY v.at DESC, v.ch LIMIT 1) AS channel
  FROM s WHERE created IS NOT NULL
)
SELECT channel, count(*) AS order_count, count(DISTINCT user_id) AS buyer_count, CAST(sum(coalesce(CAST(amount AS DECIMAL(16, 2)), 0)) AS DECIMAL(16, 2)) AS order_amount
FROM j GROUP BY channel
