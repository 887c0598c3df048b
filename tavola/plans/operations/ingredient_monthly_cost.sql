-- Ingredient units and exact cost consumed by completed orders of all channels, per month.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
)
SELECT r.ingredient_id, strftime(o.order_datetime, '%Y-%m') AS year_month, r.ingredient_name,
       CAST(sum(l.quantity * r.qty_required) AS BIGINT) AS units_used,
       CAST(sum(l.quantity * r.qty_required * r.cost_per_unit) AS DECIMAL(38,2)) AS total_cost
FROM order_lines l JOIN cur o ON o.order_id = l.order_id JOIN recipes r ON r.product_id = l.menu_item_id
WHERE o.order_status = 'completed' AND l.quantity IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY year_month, r.ingredient_id
