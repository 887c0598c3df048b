-- Each distinct history row with the start date and plan of the customer's next row.
WITH h AS (SELECT DISTINCT * FROM plan_history)
SELECT customer_id, plan_id, plan_name, start_date,
       lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS end_date,
       lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan_id
FROM h
