-- Purchases and spend of each member strictly before joining.
WITH p AS (
    SELECT l.customer_id, l.order_date, l.product_id, m.product_name, m.list_price AS price, j.join_date
    FROM purchase_log l JOIN product_master m ON m.product_id = l.product_id
    JOIN loyalty_members j ON j.customer_id = l.customer_id
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_items, CAST(sum(price) AS DECIMAL(38,2)) AS total_amount
FROM p WHERE order_date < join_date GROUP BY customer_id
