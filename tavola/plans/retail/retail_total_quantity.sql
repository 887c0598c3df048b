-- Total units sold.
SELECT CAST(sum(qty) AS BIGINT) AS total_quantity FROM shop_lines
