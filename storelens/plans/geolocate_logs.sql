-- Province, city and display location of every click log by a plain range
-- join of its IPv4 number to the place table.
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS c),
logs AS (
  SELECT log_id, trim(gis.ip, (SELECT c FROM ws)) AS ip FROM click_logs
), timed AS (
  SELECT log_id, ip, NULL AS ds,
         TRY_CAST(string_split(ip, '.')[1] AS INTEGER) AS o1, TRY_CAST(string_split(ip, '.')[2] AS INTEGER) AS o2,
         TRY_CAST(string_split(ip, '.')[3] AS INTEGER) AS o3, TRY_CAST(string_split(ip, '.')[4] AS INTEGER) AS o4
  FROM logs
), kinds AS (
  SELECT *, CASE
      WHEN ip IS NULL OR ip = '' OR lower(ip) = 'unknown' THEN 'unknown'
      WHEN starts_with(ip, '10.') OR starts_with(ip, '192.168.') OR (starts_with(ip, '172.') AND o2 BETWEEN 16 AND 31) OR ip = '127.0.0.1' THEN 'private'
      WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255 THEN 'v4'
      ELSE 'invalid' END AS kind
  FROM timed
), places AS (
  SELECT ip_from, ip_to,
         coalesce(nullif(trim(country_zh, (SELECT c FROM ws)), ''), nullif(trim(country_en, (SELECT c FROM ws)), '')) AS country,
         coalesce(nullif(trim(province_zh, (SELECT c FROM ws)), ''), nullif(trim(province_en, (SELECT c FROM ws)), '')) AS prov_raw,
         coalesce(nullif(trim(city_zh, (SELECT c FROM ws)), ''), nullif(trim(city_en, (SELECT c FROM ws)), '')) AS city_raw
  FROM ip_ranges
), named AS (
  SELECT ip_from, ip_to, coalesce(country IN ('中国', '香港', '澳门', '台湾', 'China', 'Hong Kong', 'Macao', 'Macau', 'Taiwan'), false) AS domestic,
         replace(replace(replace(prov_raw, '省', ''), '市', ''), '自治区', '') AS p0, city_raw
  FROM places
), norm AS (
  SELECT ip_from, ip_to, domestic,
         CASE WHEN contains(p0, '广西') THEN '广西' WHEN contains(p0, '内蒙古') THEN '内蒙古' WHEN contains(p0, '新疆') THEN '新疆'
              WHEN contains(p0, '宁夏') THEN '宁夏' WHEN contains(p0, '西藏') THEN '西藏'
              WHEN p0 IS NULL OR trim(p0) = '' THEN '未知' WHEN regexp_matches(p0, '[a-zA-Z]') THEN '国外' ELSE p0 END AS province,
         CASE WHEN regexp_matches(city_raw, '[a-zA-Z]') THEN '国外' ELSE city_raw END AS city_raw
  FROM named
), located AS (
  SELECT k.log_id, k.ip, k.kind, k.o1, k.o2, r.domestic, r.province, r.city_raw, r.ip_from IS NOT NULL AS found
  FROM kinds k LEFT JOIN norm r
    ON k.kind = 'v4' AND (CAST(k.o1 AS BIGINT) * 16777216 + k.o2 * 65536 + k.o3 * 256 + k.o4) BETWEEN r.ip_from AND r.ip_to
), placed AS (
  SELECT log_id, ip,
         CASE WHEN kind = 'private' THEN '内网' WHEN kind <> 'v4' OR NOT found THEN '未知' WHEN NOT domestic THEN '国外' ELSE province END AS province,
         CASE WHEN kind = 'private' THEN '内网' WHEN kind <> 'v4' OR NOT found THEN '未知' WHEN NOT domestic THEN '国外'
              ELSE coalesce(city_raw, province) END AS city,
         CASE WHEN kind = 'private' THEN '内网' WHEN kind <> 'v4' OR NOT found THEN '未知位置' WHEN NOT domestic THEN '国外'
              WHEN province <> '未知' AND city_raw IS NOT NULL THEN province || '-' || city_raw
              WHEN province <> '未知' THEN province WHEN city_raw IS NOT NULL THEN city_raw ELSE '未知位置' END AS ip_location
  FROM located
)
SELECT log_id, ip, province, city, ip_location FROM placed
