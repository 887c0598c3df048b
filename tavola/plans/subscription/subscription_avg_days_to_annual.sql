-- Exact mean days over every (trial, annual) pair of a customer, rounded to whole days.
WITH h AS (SELECT DISTINCT * FROM plan_history),
pairs AS (SELECT date_diff('day', a.start_date, b.start_date) AS gap
          FROM h a JOIN h b ON a.customer_id = b.customer_id WHERE a.plan_id = 0 AND b.plan_id = 3),
s AS (SELECT CAST(sum(gap) AS HUGEINT) AS a, CAST(count(gap) AS HUGEINT) AS b FROM pairs)
SELECT CASE WHEN b = 0 THEN NULL ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(38,0)) END
       AS avg_days_to_annual
FROM s
