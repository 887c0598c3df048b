-- Five costliest ingredients used by completed delivery orders in June 2021.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed')
SELECT r.ingredient_id, r.ingredient_name,
       CAST(round(sum(l.quantity * r.qty_required * r.cost_per_unit), 2) AS DECIMAL(38,2)) AS total_cost
FROM order_lines l JOIN done o ON o.order_id = l.order_id JOIN recipes r ON r.product_id = l.menu_item_id
WHERE o.order_datetime >= TIMESTAMP '2021-06-01' AND o.order_datetime < TIMESTAMP '2021-07-01'
  AND l.quantity IS NOT NULL
GROUP BY 1, 2 ORDER BY total_cost DESC NULLS LAST, r.ingredient_id LIMIT 5
