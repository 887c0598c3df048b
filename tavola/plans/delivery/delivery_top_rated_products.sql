-- Ten products with the best mean order rating, counting rated lines.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed'),
s AS (SELECT l.menu_item_id, p.product_name, CAST(sum(o.rating) * 100 AS HUGEINT) AS a,
             CAST(count(o.rating) AS HUGEINT) AS b, CAST(count(*) AS BIGINT) AS n
      FROM order_lines l JOIN dlv o ON o.order_id = l.order_id JOIN product_master p ON p.product_id = l.menu_item_id
      WHERE o.rating IS NOT NULL GROUP BY 1, 2)
SELECT menu_item_id AS pizza_id, product_name AS pizza_name, CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END AS avg_rating, n AS rating_count
FROM s ORDER BY avg_rating DESC NULLS LAST, pizza_id LIMIT 10
