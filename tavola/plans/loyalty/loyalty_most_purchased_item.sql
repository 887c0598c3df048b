-- The product name bought most often; ties go to the smaller name.
WITH p AS (
    SELECT l.customer_id, l.order_date, l.product_id, m.product_name, m.list_price AS price
    FROM purchase_log l JOIN product_master m ON m.product_id = l.product_id
)
SELECT product_name, CAST(count(*) AS BIGINT) AS total_orders FROM p GROUP BY product_name
ORDER BY total_orders DESC, product_name LIMIT 1
