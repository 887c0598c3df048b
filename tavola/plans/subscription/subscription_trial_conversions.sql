-- Customers with a trial row and a row of plan 1, 2, 3 or 4, in any order.
SELECT CAST(count(*) AS BIGINT) AS customers_paid_after_trial FROM (
    SELECT customer_id FROM plan_history GROUP BY customer_id
    HAVING bool_or(plan_id = 0) AND bool_or(plan_id IN (1, 2, 3, 4))
)
