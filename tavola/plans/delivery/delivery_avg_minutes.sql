-- Exact mean whole minutes (truncated toward zero) over trips of completed orders.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
t AS (
    SELECT t.*, c.promised_delivery_datetime,
           (epoch_us(t.dropoff_time) - epoch_us(t.pickup_time)) // 60000000 AS minutes
    FROM courier_trips t JOIN cur c ON c.order_id = t.order_id WHERE c.order_status = 'completed'
),
s AS (SELECT CAST(sum(minutes) * 100 AS HUGEINT) AS a, CAST(count(minutes) AS HUGEINT) AS b FROM t)
SELECT CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END AS avg_delivery_minutes FROM s
