-- Per customer with a completed order: count, revenue, first and last order time, membership.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
)
SELECT c.customer_id, CAST(count(*) AS BIGINT) AS completed_orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS completed_revenue,
       min(order_datetime) AS first_completed_at, max(order_datetime) AS last_completed_at,
       c.customer_id IN (SELECT customer_id FROM loyalty_members WHERE customer_id IS NOT NULL) AS is_member
FROM cur c WHERE order_status = 'completed' AND customer_id IS NOT NULL
GROUP BY c.customer_id
