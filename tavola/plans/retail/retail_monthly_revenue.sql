-- Revenue per calendar month.
SELECT strftime(txn_date, '%Y-%m') AS month, CAST(sum(qty * price) AS DECIMAL(38,2)) AS monthly_revenue
FROM shop_lines GROUP BY 1 ORDER BY 1
