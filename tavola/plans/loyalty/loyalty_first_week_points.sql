-- Points per member and product from the join day to six days after, both included.
WITH p AS (
    SELECT l.customer_id, l.order_date, l.product_id, m.product_name, m.list_price AS price, j.join_date
    FROM purchase_log l JOIN product_master m ON m.product_id = l.product_id
    JOIN loyalty_members j ON j.customer_id = l.customer_id
)
SELECT customer_id, product_name,
       CAST(sum(CASE WHEN product_name = 'sushi' THEN price * 10 * 2 ELSE price * 10 END) AS DECIMAL(38,2)) AS points
FROM p WHERE order_date BETWEEN join_date AND join_date + INTERVAL 6 DAY
GROUP BY customer_id, product_name
ORDER BY customer_id, points DESC, product_name
