-- Exact mean line discount per category.
WITH k AS (
    SELECT s.*, p.product_name, p.category_name, p.segment_name
    FROM shop_lines s JOIN product_master p ON p.product_id = s.prod_id
),
s AS (SELECT category_name, CAST(sum(discount) * 100 AS HUGEINT) AS a, CAST(count(discount) AS HUGEINT) AS b
      FROM k GROUP BY category_name)
SELECT category_name,
       CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END
       AS avg_discount
FROM s
