-- Ten products with the most units in completed delivery orders.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed')
SELECT l.menu_item_id AS pizza_id, p.product_name AS pizza_name, CAST(sum(l.quantity) AS BIGINT) AS qty_sold
FROM order_lines l JOIN done o ON o.order_id = l.order_id JOIN product_master p ON p.product_id = l.menu_item_id
GROUP BY 1, 2 ORDER BY qty_sold DESC NULLS LAST, pizza_id LIMIT 10
