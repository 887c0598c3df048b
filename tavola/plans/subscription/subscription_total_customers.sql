-- Distinct subscription customers.
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers FROM plan_history
