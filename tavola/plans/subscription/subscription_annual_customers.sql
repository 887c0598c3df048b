-- Distinct customers starting the annual plan in 2020.
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS annual_2020_customers
FROM plan_history WHERE plan_id = 3 AND year(start_date) = 2020
