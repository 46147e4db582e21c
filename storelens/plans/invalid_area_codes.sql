-- Provinces whose area code is missing or not exactly six ASCII digits.
SELECT province_id, province_name, area_code FROM provinces
WHERE area_code IS NULL OR NOT regexp_full_match(area_code, '[0-9]{6}')
