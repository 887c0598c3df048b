-- Sum of completed current order totals, rounded half away from zero to cents.
WITH cur AS (
    SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM food_orders)
    WHERE rn = 1
),
done AS (SELECT * FROM cur WHERE order_status = 'completed')
SELECT CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS total_revenue FROM done
