-- Daily device event counts at three levels: system, brand within it, version within that.
WITH t AS (
  SELECT device, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE device IS NOT NULL AND device.plat IS NOT NULL AND device.brand IS NOT NULL
), d AS (
  SELECT CAST(make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) + INTERVAL 8 HOUR AS DATE) AS ds,
         lower(trim(device.plat)) AS p, lower(trim(device.brand)) AS b, device.brand AS raw, device.platv AS platv
  FROM t WHERE n > 0 AND n < 100000000000000000
), nd AS (
  SELECT ds,
         CASE WHEN p = '' THEN 'Unknown' WHEN contains(p, 'ios') OR p IN ('iphone', 'ipad') THEN 'iOS'
              WHEN contains(p, 'android') THEN 'Android' ELSE 'Other' END AS os_type,
         CASE WHEN contains(b, 'apple') OR contains(b, 'iphone') OR contains(b, 'ipad') THEN 'Apple'
              WHEN contains(b, 'mi') THEN 'Xiaomi'
              WHEN contains(b, 'huawei') OR contains(b, 'honor') THEN 'Huawei'
              WHEN contains(b, 'samsung') THEN 'Samsung' WHEN contains(b, 'oppo') THEN 'OPPO'
              WHEN contains(b, 'vivo') THEN 'VIVO' WHEN contains(b, 'oneplus') THEN 'OnePlus'
              WHEN contains(b, 'meizu') THEN 'Meizu' WHEN b = '' THEN 'unknown'
              ELSE upper(substring(raw, 1, 1)) || substring(raw, 2) END AS brand,
         CASE WHEN platv IS NULL OR platv = '' THEN 'unknown' ELSE platv END AS version
  FROM d
)
SELECT ds, 'os' AS stats_type, os_type, 'all' AS brand, 'all' AS version, count(*) AS device_count FROM nd GROUP BY ds, os_type
UNION ALL
SELECT ds, 'brand', os_type, brand, 'all', count(*) FROM nd GROUP BY ds, os_type, brand
UNION ALL
SELECT ds, 'version', os_type, brand, version, count(*) FROM nd GROUP BY ds, os_type, brand, version
