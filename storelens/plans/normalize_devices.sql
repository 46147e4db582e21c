-- Canonical operating system, brand and version of each log's device.
WITH d AS (
  SELECT log_id, device.plat AS plat, device.brand AS brand, device.platv AS platv,
         lower(trim(device.plat)) AS p, lower(trim(device.brand)) AS b
  FROM click_logs WHERE device IS NOT NULL AND device.plat IS NOT NULL AND device.brand IS NOT NULL
)
SELECT log_id,
       CASE WHEN p = '' THEN 'Unknown' WHEN contains(p, 'ios') OR p IN ('iphone', 'ipad') THEN 'iOS'
            WHEN contains(p, 'android') THEN 'Android' ELSE 'Other' END AS os_type,
       CASE WHEN contains(b, 'apple') OR contains(b, 'iphone') OR contains(b, 'ipad') THEN 'Apple'
            WHEN contains(b, 'mi') THEN 'Xiaomi'
            WHEN contains(b, 'huawei') OR contains(b, 'honor') THEN 'Huawei'
            WHEN contains(b, 'samsung') THEN 'Samsung' WHEN contains(b, 'oppo') THEN 'OPPO'
            WHEN contains(b, 'vivo') THEN 'VIVO' WHEN contains(b, 'oneplus') THEN 'OnePlus'
            WHEN contains(b, 'meizu') THEN 'Meizu' WHEN b = '' THEN 'unknown'
            ELSE upper(substring(brand, 1, 1)) || substring(brand, 2) END AS brand,
       CASE WHEN platv IS NULL OR platv = '' THEN 'unknown' ELSE platv END AS version
FROM d
