-- Revenue per membership flag.
SELECT member, CAST(sum(qty * price) AS DECIMAL(38,2)) AS total_revenue FROM shop_lines GROUP BY member
