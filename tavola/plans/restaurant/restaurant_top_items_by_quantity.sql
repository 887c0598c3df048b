-- Ten menu items with the most units in completed orders; ties by smaller id.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed')
SELECT l.menu_item_id, p.product_name AS item_name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity_sold
FROM order_lines l JOIN done o ON l.order_id = o.order_id JOIN product_master p ON p.product_id = l.menu_item_id
GROUP BY l.menu_item_id, p.product_name
ORDER BY total_quantity_sold DESC NULLS LAST, l.menu_item_id
LIMIT 10
