-- Units per product name.
WITH k AS (
    SELECT s.*, p.product_name, p.category_name, p.segment_name
    FROM shop_lines s JOIN product_master p ON p.product_id = s.prod_id
)
SELECT product_name, CAST(sum(qty) AS BIGINT) AS total_sold FROM k GROUP BY product_name
ORDER BY total_sold DESC NULLS LAST, product_name
