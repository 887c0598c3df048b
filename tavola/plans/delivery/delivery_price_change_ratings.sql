-- Mean rating per product within 90 days before and from each price change.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed'),
pairs AS (
    SELECT c.product_id, o.rating, o.order_datetime < CAST(c.change_date AS TIMESTAMP) AS before
    FROM order_lines l JOIN dlv o ON o.order_id = l.order_id JOIN price_changes c ON c.product_id = l.menu_item_id
    WHERE o.order_datetime BETWEEN CAST(c.change_date - INTERVAL 90 DAY AS TIMESTAMP)
                              AND CAST(c.change_date + INTERVAL 90 DAY AS TIMESTAMP)
),
s AS (SELECT product_id,
             CAST(sum(rating) FILTER (WHERE before) * 100 AS HUGEINT) AS a1,
             CAST(count(rating) FILTER (WHERE before) AS HUGEINT) AS b1,
             CAST(sum(rating) FILTER (WHERE NOT before) * 100 AS HUGEINT) AS a2,
             CAST(count(rating) FILTER (WHERE NOT before) AS HUGEINT) AS b2
      FROM pairs GROUP BY product_id)
SELECT product_id AS pizza_id,
       CASE WHEN b1 = 0 THEN NULL
            ELSE CAST(sign(a1) * ((2 * abs(a1) + b1) // (2 * b1)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END
       AS avg_rating_before,
       CASE WHEN b2 = 0 THEN NULL
            ELSE CAST(sign(a2) * ((2 * abs(a2) + b2) // (2 * b2)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END
       AS avg_rating_after
FROM s ORDER BY pizza_id
