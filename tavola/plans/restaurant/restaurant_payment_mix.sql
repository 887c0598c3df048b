-- Each payment type's share of completed orders.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed'),
counts AS (SELECT payment_type, CAST(count(*) AS HUGEINT) AS n FROM done GROUP BY payment_type),
total AS (SELECT CAST(count(*) AS HUGEINT) AS w FROM done)
SELECT payment_type, CAST(n AS BIGINT) AS orders_count,
       CAST((2 * 10000 * n + w) // (2 * w) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS pct_of_orders
FROM counts, total
ORDER BY orders_count DESC, payment_type NULLS FIRST
