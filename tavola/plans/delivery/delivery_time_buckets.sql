-- Trips of completed orders per duration bucket, in bucket order.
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
b AS (SELECT CASE WHEN minutes <= 10 THEN 0 WHEN minutes <= 20 THEN 1 WHEN minutes <= 30 THEN 2
                  WHEN minutes <= 45 THEN 3 ELSE 4 END AS idx FROM t)
SELECT ['0-10', '11-20', '21-30', '31-45', '46+'][idx + 1] AS bucket, CAST(count(*) AS BIGINT) AS orders_count
FROM b GROUP BY idx ORDER BY idx
