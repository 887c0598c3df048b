-- Completed revenue per calendar month.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed')
SELECT strftime(order_datetime, '%Y-%m') AS year_month,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS monthly_revenue
FROM done GROUP BY 1 ORDER BY 1
