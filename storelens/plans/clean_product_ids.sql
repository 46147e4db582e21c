-- Cleaned product ids of click logs: CR/LF removed, trimmed, shop URLs
-- reduced to the item id, blanks and 'null' as null.
WITH c AS (
  SELECT log_id, product_id AS raw_product_id,
         trim(regexp_replace(product_id, '[\r\n]', '', 'g'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s
  FROM click_logs WHERE product_id IS NOT NULL
), u AS (
  SELECT log_id, raw_product_id,
         CASE WHEN contains(s, 'shop.mall-example.test') THEN split_part(string_split(s, '/')[-1], '.', 1) ELSE s END AS p
  FROM c
)
SELECT log_id, raw_product_id, CASE WHEN p <> '' AND p <> 'null' THEN p END AS product_id FROM u
