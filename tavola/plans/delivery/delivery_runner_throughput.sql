-- Distinct completed deliveries per runner, in total and per distinct pickup month.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
t AS (
    SELECT t.*, c.promised_delivery_datetime,
           (epoch_us(t.dropoff_time) - epoch_us(t.pickup_time)) // 60000000 AS minutes
    FROM courier_trips t JOIN cur c ON c.order_id = t.order_id WHERE c.order_status = 'completed'
),
s AS (SELECT runner_id, runner_name AS name, CAST(count(DISTINCT order_id) AS HUGEINT) AS n,
             CAST(count(DISTINCT strftime(pickup_time, '%Y-%m')) AS HUGEINT) AS b
      FROM t GROUP BY runner_id, runner_name)
SELECT runner_id, name, CAST(n AS BIGINT) AS deliveries_count,
       CASE WHEN b = 0 THEN NULL
            ELSE CAST((2 * 100 * n + b) // (2 * b) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END
       AS avg_deliveries_per_month
FROM s ORDER BY deliveries_count DESC, runner_id, name
