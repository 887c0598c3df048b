-- Exact mean days over (basic, pro) pairs of a customer that both start in 2020.
WITH h AS (SELECT DISTINCT * FROM plan_history),
y AS (SELECT * FROM h WHERE year(start_date) = 2020),
pairs AS (SELECT date_diff('day', a.start_date, b.start_date) AS gap
          FROM y a JOIN y b ON a.customer_id = b.customer_id WHERE a.plan_id = 1 AND b.plan_id = 2),
s AS (SELECT CAST(sum(gap) AS HUGEINT) AS a, CAST(count(gap) AS HUGEINT) AS b FROM pairs)
SELECT CASE WHEN b = 0 THEN NULL ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(38,0)) END
       AS avg_days_basic_to_pro
FROM s
