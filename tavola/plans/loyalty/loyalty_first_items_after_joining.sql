-- Purchases on each member's earliest purchase date on or after joining.
WITH p AS (
    SELECT l.customer_id, l.order_date, l.product_id, m.product_name, m.list_price AS price, j.join_date
    FROM purchase_log l JOIN product_master m ON m.product_id = l.product_id
    JOIN loyalty_members j ON j.customer_id = l.customer_id
),
kept AS (SELECT * FROM p WHERE order_date >= join_date),
firsts AS (SELECT customer_id, min(order_date) AS d FROM kept GROUP BY customer_id)
SELECT k.customer_id, k.product_name, k.order_date
FROM kept k JOIN firsts f ON f.customer_id = k.customer_id AND k.order_date = f.d
