WITH known AS (
  SELECT * FROM plan_history WHERE start_date <= DATE '2021-12-31'
), starts AS (
  SELECT customer_id, min(start_date) AS start FROM known WHERE plan_id <> 4 GROUP BY customer_id
), stays AS (
  SELECT s.customer_id, min(k.start_date) IS NOT NULL AS lost, coalesce(min(k.start_date), DATE '2021-12-31') - s.start AS days
  FROM starts s LEFT JOIN known k ON k.customer_id = s.customer_id AND k.plan_id = 4 AND k.start_date >= s.start
  GROUP BY s.customer_id, s.start
), losses AS (
  SELECT l.days, (SELECT count(*) FROM stays s WHERE s.days >= l.days) AS at_risk, count(*) AS customers_lost
  FROM stays l WHERE lost GROUP BY l.days
)
SELECT days, at_risk, customers_lost, product(1 - customers_lost / at_risk) OVER (ORDER BY days) AS surviving_share
FROM losses
ORDER BY days
