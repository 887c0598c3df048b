-- Exact sum of qty x price over all shop lines.
SELECT CAST(sum(qty * price) AS DECIMAL(38,2)) AS total_revenue FROM shop_lines
