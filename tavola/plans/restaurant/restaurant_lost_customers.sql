-- Customers with a completed order in 2020 and none in 2021; a NULL customer never matches.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed'),
a AS (SELECT DISTINCT customer_id FROM done WHERE year(order_datetime) = 2020),
b AS (SELECT DISTINCT customer_id FROM done WHERE year(order_datetime) = 2021)
SELECT CAST(count(*) AS BIGINT) AS customers_lost
FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customer_id = a.customer_id)
