WITH months AS (
  SELECT strftime(month, '%Y-%m') AS closing_month, month + INTERVAL 1 month AS closed
  FROM generate_series((SELECT date_trunc('month', min(updated_at)) FROM food_orders),
                       (SELECT date_trunc('month', max(updated_at)) FROM food_orders), INTERVAL 1 month) AS series(month)
), known AS (
  SELECT m.closing_month, f.*, row_number() OVER (PARTITION BY m.closing_month, f.order_id ORDER BY f.updated_at DESC) AS version
  FROM months m JOIN food_orders f ON f.updated_at < m.closed
), closings AS (
  SELECT o.year_month, m.closing_month, CAST(coalesce(sum(k.total_amount), 0) AS decimal(38, 2)) AS revenue
  FROM (SELECT DISTINCT strftime(order_datetime, '%Y-%m') AS year_month FROM food_orders) o CROSS JOIN months m
  LEFT JOIN known k ON k.closing_month = m.closing_month AND k.version = 1 AND strftime(k.order_datetime, '%Y-%m') = o.year_month
    AND lower(trim(k.order_status)) = 'completed'
  GROUP BY o.year_month, m.closing_month
), changes AS (
  SELECT *, revenue - lag(revenue, 1, 0) OVER (PARTITION BY year_month ORDER BY closing_month) AS revenue_change FROM closings
)
SELECT year_month, closing_month, revenue, revenue_change
FROM changes
WHERE revenue_change <> 0
ORDER BY year_month, closing_month
