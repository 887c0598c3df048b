-- Customers with more than one completed order.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed')
SELECT customer_id, CAST(count(*) AS BIGINT) AS completed_orders
FROM done GROUP BY customer_id HAVING count(*) > 1
ORDER BY completed_orders DESC, customer_id NULLS FIRST
