WITH states AS (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_start
    FROM (SELECT DISTINCT * FROM plan_history)
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), date_trunc('month', max(start_date)), INTERVAL 1 MONTH)) AS month
    FROM plan_history
), totals AS (
    SELECT month, coalesce(sum(CASE plan_id WHEN 4 THEN 0 WHEN 3 THEN price ELSE price * 12 END), 0) * 100 AS twelfths
    FROM months LEFT JOIN states ON start_date <= last_day(month) AND (next_start IS NULL OR next_start > last_day(month))
    GROUP BY month
)
SELECT strftime(month, '%Y-%m') AS year_month,
       CAST((2 * CAST(twelfths AS HUGEINT) + 12) // 24 AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS recurring_revenue
FROM totals ORDER BY year_month
