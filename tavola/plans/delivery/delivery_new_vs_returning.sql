-- First (lowest order id per customer) and repeat delivery orders per month.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
dlv AS (SELECT * FROM cur WHERE channel = 'delivery'),
done AS (SELECT * FROM dlv WHERE order_status = 'completed'),
firsts AS (SELECT min(order_id) AS order_id FROM dlv GROUP BY customer_id)
SELECT strftime(d.order_datetime, '%Y-%m') AS year_month,
       CAST(count(f.order_id) AS BIGINT) AS new_customers,
       CAST(count(*) - count(f.order_id) AS BIGINT) AS returning_customers
FROM dlv d LEFT JOIN firsts f ON f.order_id = d.order_id
GROUP BY 1 ORDER BY 1
