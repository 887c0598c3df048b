-- Fifteen menu items by completed units x (list price - cost price).
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed'),
items AS (
    SELECT l.menu_item_id, CAST(sum(l.quantity) AS BIGINT) AS qty_sold
    FROM order_lines l JOIN done o ON l.order_id = o.order_id GROUP BY l.menu_item_id
)
SELECT i.menu_item_id, p.product_name AS item_name, p.list_price, p.cost_price, i.qty_sold,
       CAST(round(i.qty_sold * (p.list_price - p.cost_price), 2) AS DECIMAL(38,2)) AS approx_gross_profit
FROM items i JOIN product_master p ON p.product_id = i.menu_item_id
ORDER BY approx_gross_profit DESC NULLS LAST, i.menu_item_id
LIMIT 15
