-- The order table with parsed UTC+8 times, two-decimal money (half up from
-- the stored value's shortest decimal text) and a date load day; rows whose
-- create time does not parse are left out.
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info),
t AS (
  SELECT *, CASE WHEN regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(create_time, '%m/%d/%Y %H:%M:%S') - INTERVAL 8 HOUR END AS ct,
            CASE WHEN regexp_full_match(operate_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(operate_time, '%m/%d/%Y %H:%M:%S') - INTERVAL 8 HOUR END AS ot,
            CASE WHEN regexp_full_match(expire_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(expire_time, '%m/%d/%Y %H:%M:%S') - INTERVAL 8 HOUR END AS et
  FROM o
)
SELECT id, order_status, user_id, province_id,
       CAST(CAST(final_total_amount AS VARCHAR) AS DECIMAL(16, 2)) AS final_total_amount,
       CAST(CAST(original_total_amount AS VARCHAR) AS DECIMAL(16, 2)) AS original_total_amount,
       CAST(CAST(benefit_reduce_amount AS VARCHAR) AS DECIMAL(16, 2)) AS benefit_reduce_amount,
       CAST(CAST(feight_fee AS VARCHAR) AS DECIMAL(16, 2)) AS feight_fee,
       ct AS create_time, ot AS operate_time, et AS expire_time,
       CAST(try_strptime(ds, '%Y%m%d') AS DATE) AS ds
FROM t WHERE ct IS NOT NULL
