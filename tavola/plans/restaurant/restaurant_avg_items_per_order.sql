-- Exact mean units per completed order that has lines.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed'),
per_order AS (
    SELECT l.order_id, sum(l.quantity) AS items FROM order_lines l JOIN done o ON l.order_id = o.order_id
    GROUP BY l.order_id
),
s AS (SELECT CAST(sum(items) * 100 AS HUGEINT) AS a, CAST(count(items) AS HUGEINT) AS b FROM per_order)
SELECT CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END
       AS avg_items_per_order
FROM s
