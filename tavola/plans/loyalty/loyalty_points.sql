-- Ten points per currency unit, doubled for sushi.
WITH p AS (
    SELECT l.customer_id, l.order_date, l.product_id, m.product_name, m.list_price AS price
    FROM purchase_log l JOIN product_master m ON m.product_id = l.product_id
)
SELECT customer_id,
       CAST(sum(CASE WHEN product_name = 'sushi' THEN price * 10 * 2 ELSE price * 10 END) AS DECIMAL(38,2))
       AS total_points
FROM p GROUP BY customer_id
