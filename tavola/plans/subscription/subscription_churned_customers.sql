-- Customers who ever churned.
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS churned_customers FROM plan_history WHERE plan_id = 4
