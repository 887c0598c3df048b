-- Ingredient units used by completed delivery orders per month.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed')
SELECT r.ingredient_id, r.ingredient_name, strftime(o.order_datetime, '%Y-%m') AS year_month,
       CAST(sum(r.qty_required * l.quantity) AS BIGINT) AS total_units_used
FROM order_lines l JOIN done o ON o.order_id = l.order_id JOIN recipes r ON r.product_id = l.menu_item_id
WHERE l.quantity IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY year_month, total_units_used DESC, r.ingredient_id
