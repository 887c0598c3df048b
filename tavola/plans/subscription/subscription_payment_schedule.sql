WITH plans AS (
  SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_start
  FROM (SELECT DISTINCT customer_id, plan_id, price, start_date FROM plan_history)
), due AS (
  SELECT customer_id, CAST(start_date + to_months(CAST(step AS integer)) AS date) AS payment_date, plan_id, price AS amount, next_start
  FROM plans, range(0, 600) AS months(step)
  WHERE plan_id IN (1, 2) OR (plan_id = 3 AND step % 12 = 0)
)
SELECT customer_id, payment_date, plan_id, amount
FROM due
WHERE payment_date <= DATE '2021-12-31' AND (next_start IS NULL OR payment_date < next_start)
