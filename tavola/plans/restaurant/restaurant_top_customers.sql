-- Ten customers with the highest completed revenue and their order counts.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed')
SELECT customer_id, CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS lifetime_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count
FROM done GROUP BY customer_id
ORDER BY lifetime_revenue DESC NULLS LAST, customer_id NULLS FIRST
LIMIT 10
