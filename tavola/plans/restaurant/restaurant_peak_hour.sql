-- The hour of day with the most completed revenue; ties go to the earlier hour.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed')
SELECT CAST(hour(order_datetime) AS INTEGER) AS hour_of_day,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue
FROM done GROUP BY 1
ORDER BY revenue DESC NULLS LAST, hour_of_day
LIMIT 1
