-- Each customer's most bought product names, ties included.
WITH p AS (
    SELECT l.customer_id, l.order_date, l.product_id, m.product_name, m.list_price AS price
    FROM purchase_log l JOIN product_master m ON m.product_id = l.product_id
),
counts AS (SELECT customer_id, product_name, CAST(count(*) AS BIGINT) AS order_count FROM p GROUP BY 1, 2)
SELECT customer_id, product_name, order_count FROM counts c
WHERE order_count = (SELECT max(order_count) FROM counts d WHERE d.customer_id = c.customer_id)
