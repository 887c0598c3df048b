-- Per runner and pickup month: trips, completed trips, their exact mean minutes and late share.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
t AS (SELECT t.runner_id, strftime(t.pickup_time, '%Y-%m') AS year_month,
             coalesce(c.order_status = 'completed', false) AS done,
             (epoch_us(t.dropoff_time) - epoch_us(t.pickup_time)) // 60000000 AS minutes,
             coalesce(t.dropoff_time > c.promised_delivery_datetime, false) AS late
      FROM courier_trips t LEFT JOIN cur c ON c.order_id = t.order_id),
s AS (SELECT runner_id, year_month, count(*) AS trips, CAST(count(*) FILTER (WHERE done) AS HUGEINT) AS w,
             CAST(sum(minutes) FILTER (WHERE done) * 100 AS HUGEINT) AS a,
             CAST(count(minutes) FILTER (WHERE done) AS HUGEINT) AS b,
             CAST(count(*) FILTER (WHERE done AND late) AS HUGEINT) AS n
      FROM t GROUP BY runner_id, year_month)
SELECT runner_id, year_month, CAST(trips AS BIGINT) AS trips, CAST(w AS BIGINT) AS completed_trips,
       CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END
       AS avg_minutes,
       CASE WHEN w = 0 THEN NULL
            ELSE CAST((2 * 10000 * n + w) // (2 * w) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END AS pct_late
FROM s ORDER BY runner_id, year_month NULLS FIRST
