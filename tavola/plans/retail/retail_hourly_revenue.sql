-- Revenue per hour of day.
SELECT CAST(hour(txn_date) AS INTEGER) AS hour_of_day, CAST(sum(qty * price) AS DECIMAL(38,2)) AS revenue
FROM shop_lines GROUP BY 1 ORDER BY 1
