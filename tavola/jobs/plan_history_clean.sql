-- Distinct history rows whose plan code and name agree with the plan list.
SELECT DISTINCT * FROM plan_history
WHERE (plan_id = 0 AND plan_name = 'trial') OR (plan_id = 1 AND plan_name = 'basic monthly')
   OR (plan_id = 2 AND plan_name = 'pro monthly') OR (plan_id = 3 AND plan_name = 'annual')
   OR (plan_id = 4 AND plan_name = 'churn')
