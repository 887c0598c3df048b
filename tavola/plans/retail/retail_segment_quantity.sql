-- Units per product segment; NULL is one segment.
WITH k AS (
    SELECT s.*, p.product_name, p.category_name, p.segment_name
    FROM shop_lines s JOIN product_master p ON p.product_id = s.prod_id
)
SELECT segment_name, CAST(sum(qty) AS BIGINT) AS total_qty FROM k GROUP BY segment_name
ORDER BY total_qty DESC NULLS LAST, segment_name NULLS FIRST
