-- Completed orders and revenue per weekday, Monday first.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed')
SELECT strftime(order_datetime, '%A') AS day_of_week, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue
FROM done GROUP BY 1
ORDER BY list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_of_week)
