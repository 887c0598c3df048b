-- One row per trip whose order has a current row, with status, whole minutes and lateness.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
)
SELECT t.trip_id, t.runner_id, t.order_id, c.order_status,
       (epoch_us(t.dropoff_time) - epoch_us(t.pickup_time)) // 60000000 AS minutes,
       coalesce(t.dropoff_time > c.promised_delivery_datetime, false) AS is_late
FROM courier_trips t JOIN cur c ON c.order_id = t.order_id
