-- Exact mean completed delivery order total.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed'),
s AS (SELECT CAST(sum(total_amount) * 100 AS HUGEINT) AS a, CAST(count(total_amount) AS HUGEINT) AS b FROM done)
SELECT CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END AS avg_order_value FROM s
