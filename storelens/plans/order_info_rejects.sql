-- Orders (one per id) whose create time does not parse as MM/dd/yyyy HH:mm:ss.
SELECT * FROM (SELECT DISTINCT ON (id) * FROM order_info)
WHERE NOT coalesce(regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(create_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL, false)
