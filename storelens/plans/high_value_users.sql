-- Buyers up to 2026-04-14 with a score from 1 to 5 for recency, frequency and amount.
WITH o AS (SELECT DISTINCT ON (id) * FROM order_info WHERE order_status = '1002' AND user_id IS NOT NULL),
dated AS (
  SELECT o.*, CAST(try_strptime(create_time, '%m/%d/%Y %H:%M:%S') AS DATE) AS d
  FROM o WHERE regexp_full_match(create_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), users AS (
  SELECT user_id, CAST(DATE '2026-04-14' - max(d) AS INTEGER) AS recency_days, count(*) AS order_count,
         CAST(coalesce(sum(CAST(final_total_amount AS DECIMAL(16, 2))), 0) AS DECIMAL(16, 2)) AS total_amount
  FROM dated WHERE d <= DATE '2026-04-14' GROUP BY user_id
), scored AS (
  SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
         1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
         1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS amount_score
  FROM users
)
SELECT *, recency_score >= 4 AND frequency_score >= 4 AND amount_score >= 4 AS is_high_value FROM scored
