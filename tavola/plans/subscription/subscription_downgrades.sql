-- Direct moves from pro monthly to basic monthly.
WITH h AS (SELECT DISTINCT * FROM plan_history)
SELECT CAST(count(*) AS BIGINT) AS downgraded_customers FROM (
    SELECT plan_id, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan FROM h
) WHERE plan_id = 2 AND next_plan = 1
