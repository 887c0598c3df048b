-- List-price spend per customer over purchases of known products.
WITH p AS (
    SELECT l.customer_id, l.order_date, l.product_id, m.product_name, m.list_price AS price
    FROM purchase_log l JOIN product_master m ON m.product_id = l.product_id
)
SELECT customer_id, CAST(sum(price) AS DECIMAL(38,2)) AS total_spent FROM p GROUP BY customer_id
