-- (trial, annual) pairs of a customer counted in 30-day bins of the gap.
WITH h AS (SELECT DISTINCT * FROM plan_history),
pairs AS (SELECT CAST(floor(date_diff('day', a.start_date, b.start_date) / 30) AS BIGINT) AS bin
          FROM h a JOIN h b ON a.customer_id = b.customer_id WHERE a.plan_id = 0 AND b.plan_id = 3)
SELECT CAST(bin * 30 + 1 AS VARCHAR) || '-' || CAST((bin + 1) * 30 AS VARCHAR) || ' days' AS day_range,
       CAST(count(*) AS BIGINT) AS customers_count
FROM pairs GROUP BY bin ORDER BY bin
