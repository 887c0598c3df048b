-- Revenue per category.
WITH k AS (
    SELECT s.*, p.product_name, p.category_name, p.segment_name
    FROM shop_lines s JOIN product_master p ON p.product_id = s.prod_id
)
SELECT category_name, CAST(sum(qty * price) AS DECIMAL(38,2)) AS category_revenue FROM k GROUP BY category_name
ORDER BY category_revenue DESC NULLS LAST, category_name
