-- Shop revenue and lines per clock hour.
SELECT date_trunc('hour', txn_date) AS window_start, CAST(sum(qty * price) AS DECIMAL(38,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM shop_lines GROUP BY 1 ORDER BY 1
