WITH parts AS (
  SELECT greatest(pickup_time, day) AS began, dropoff_time AS ended, CAST(day AS date) AS day
  FROM courier_trips, generate_series(date_trunc('day', pickup_time), dropoff_time - INTERVAL 1 microsecond, INTERVAL 1 day) AS days(day)
  WHERE dropoff_time > pickup_time
), moments AS (
  SELECT m.day, m.began, count(*) AS under_way
  FROM (SELECT DISTINCT day, began FROM parts) m JOIN parts p ON p.day = m.day AND p.began <= m.began AND p.ended > m.began
  GROUP BY m.day, m.began
)
SELECT day, max(under_way) AS peak_trips, arg_min(began, (-under_way, began)) AS peak_start
FROM moments
GROUP BY day
ORDER BY day
