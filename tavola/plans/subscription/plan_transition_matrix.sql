-- Direct moves between every pair of plans over the distinct history.
WITH h AS (SELECT DISTINCT * FROM plan_history)
SELECT plan_id AS from_plan_id, next_plan AS to_plan_id, CAST(count(*) AS BIGINT) AS moves FROM (
    SELECT plan_id, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan FROM h
) WHERE next_plan IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
