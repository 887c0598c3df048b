WITH parts AS (
    SELECT runner_id, hour, greatest(pickup_time, hour) AS started, least(dropoff_time, hour + INTERVAL 1 HOUR) AS ended
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', pickup_time), dropoff_time, INTERVAL 1 HOUR)) AS hour
          FROM courier_trips WHERE dropoff_time > pickup_time)
    WHERE hour < dropoff_time
), ordered AS (
    SELECT *, max(ended) OVER (PARTITION BY runner_id, hour ORDER BY started, ended
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM parts
), busy AS (
    SELECT runner_id, CAST(hour(hour) AS INT) AS hour_of_day,
           sum(greatest(0, epoch_us(ended) - greatest(epoch_us(started), coalesce(epoch_us(reached), epoch_us(started))))) AS micros
    FROM ordered GROUP BY ALL
)
SELECT runner_id, hour_of_day, CAST((2 * CAST(micros AS HUGEINT) + 600000) // 1200000 AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) AS busy_minutes
FROM busy ORDER BY runner_id, hour_of_day
