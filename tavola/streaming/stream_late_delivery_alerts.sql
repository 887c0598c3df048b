-- Trips dropped off strictly after their order's promised time, with whole minutes late.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
)
SELECT t.trip_id, t.order_id, t.runner_id,
       (epoch_us(t.dropoff_time) - epoch_us(c.promised_delivery_datetime)) // 60000000 AS minutes_late
FROM courier_trips t JOIN cur c ON c.order_id = t.order_id
WHERE t.dropoff_time > c.promised_delivery_datetime
