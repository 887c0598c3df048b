-- Cancelled delivery orders per reason as a share of all delivery orders.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed'),
c AS (SELECT cancel_reason, CAST(count(*) AS HUGEINT) AS n FROM dlv WHERE order_status = 'cancelled'
      GROUP BY cancel_reason),
total AS (SELECT CAST(count(*) AS HUGEINT) AS w FROM dlv)
SELECT cancel_reason, CAST(n AS BIGINT) AS cancelled_count,
       CAST((2 * 10000 * n + w) // (2 * w) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS pct_of_orders
FROM c, total ORDER BY cancelled_count DESC, cancel_reason NULLS FIRST
