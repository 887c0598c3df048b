-- One current row per order: the version with the latest updated_at, status trimmed and lower-cased.
SELECT order_id, customer_id, channel, order_datetime, total_amount, payment_type,
       lower(trim(order_status)) AS order_status, rating, promised_delivery_datetime, cancel_reason, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
WHERE rn = 1
