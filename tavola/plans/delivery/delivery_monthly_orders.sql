-- Completed delivery orders per month.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed')
SELECT strftime(order_datetime, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS orders_count
FROM done GROUP BY 1 ORDER BY 1
