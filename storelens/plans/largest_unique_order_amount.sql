-- Largest order amount that occurs in exactly one order.
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info WHERE final_total_amount IS NOT NULL),
once AS (SELECT final_total_amount AS a FROM o GROUP BY final_total_amount HAVING count(*) = 1)
SELECT max(a) AS num FROM once
