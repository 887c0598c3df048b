-- Plan starts per plan over the distinct history.
WITH h AS (SELECT DISTINCT * FROM plan_history)
SELECT plan_id, plan_name, CAST(count(customer_id) AS BIGINT) AS customers_count FROM h
GROUP BY plan_id, plan_name ORDER BY plan_id, plan_name
