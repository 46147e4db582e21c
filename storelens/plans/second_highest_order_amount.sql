-- Second-highest distinct order amount, or one null row.
SELECT (SELECT DISTINCT final_total_amount FROM order_info WHERE final_total_amount IS NOT NULL
        ORDER BY final_total_amount DESC LIMIT 1 OFFSET 1) AS amount
