-- Share of completed-order trips dropped off after the promise; NULLs count as on time.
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
s AS (SELECT CAST(count(*) FILTER (WHERE dropoff_time > promised_delivery_datetime) AS HUGEINT) AS late,
             CAST(count(*) AS HUGEINT) AS w FROM t)
SELECT CASE WHEN w = 0 THEN NULL
            ELSE CAST((2 * 10000 * late + w) // (2 * w) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END
       AS pct_late_deliveries
FROM s
