-- Revenue per weekday, Monday first.
SELECT strftime(txn_date, '%A') AS day_of_week, CAST(sum(qty * price) AS DECIMAL(38,2)) AS revenue
FROM shop_lines GROUP BY 1
ORDER BY list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_of_week)
