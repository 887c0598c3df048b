-- Units over all lines of delivery orders, any status.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed')
SELECT CAST(sum(l.quantity) AS BIGINT) AS total_pizzas_ordered FROM order_lines l JOIN dlv o ON o.order_id = l.order_id
