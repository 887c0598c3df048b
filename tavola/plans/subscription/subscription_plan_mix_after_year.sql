-- Distinct customers starting each plan after 2020, as a share of all customers.
WITH c AS (SELECT plan_id, plan_name, CAST(count(DISTINCT customer_id) AS HUGEINT) AS n
           FROM plan_history WHERE year(start_date) > 2020 GROUP BY plan_id, plan_name),
total AS (SELECT CAST(count(DISTINCT customer_id) AS HUGEINT) AS w FROM plan_history)
SELECT plan_id, plan_name, CAST(n AS BIGINT) AS customers_count,
       CAST((2 * 1000 * n + w) // (2 * w) AS DECIMAL(36,0)) * CAST(0.1 AS DECIMAL(2,1)) AS pct_customers
FROM c, total ORDER BY plan_id, plan_name
