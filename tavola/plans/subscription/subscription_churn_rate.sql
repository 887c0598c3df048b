-- Churned customers as a percentage of all customers.
WITH s AS (SELECT CAST(count(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS HUGEINT) AS n,
                  CAST(count(DISTINCT customer_id) AS HUGEINT) AS w FROM plan_history)
SELECT CASE WHEN w = 0 THEN NULL
            ELSE CAST((2 * 10000 * n + w) // (2 * w) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END
       AS churn_percentage
FROM s
