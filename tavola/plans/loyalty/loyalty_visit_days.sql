-- Distinct purchase dates per customer.
SELECT customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS visit_days FROM purchase_log GROUP BY customer_id
