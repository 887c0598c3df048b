-- Completed revenue and orders per month of the current orders.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
)
SELECT strftime(order_datetime, '%Y-%m') AS year_month, CAST(sum(total_amount) AS DECIMAL(38,2)) AS monthly_revenue,
       CAST(count(*) AS BIGINT) AS orders_count
FROM cur WHERE order_status = 'completed' GROUP BY 1 ORDER BY 1
