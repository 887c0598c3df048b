-- Every purchase on each customer's first purchase date, duplicates included.
WITH p AS (
    SELECT l.customer_id, l.order_date, l.product_id, m.product_name, m.list_price AS price
    FROM purchase_log l JOIN product_master m ON m.product_id = l.product_id
),
firsts AS (SELECT customer_id, min(order_date) AS d FROM p GROUP BY customer_id)
SELECT p.customer_id, p.product_name FROM p JOIN firsts f ON f.customer_id = p.customer_id AND p.order_date = f.d
