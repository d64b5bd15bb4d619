-- Each driver's stretches of movement, cut at midnight and added up per day.
WITH instants AS (
    SELECT DISTINCT driver_id, epoch_us(event_ts) AS micros
    FROM gps_pings
    WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL AND speed_kmph BETWEEN 3 AND 250
), gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY driver_id ORDER BY micros) AS gap FROM instants
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600e6) OVER (PARTITION BY driver_id ORDER BY micros) AS stretch FROM gaps
), days AS (
    SELECT driver_id, min(micros) AS began, max(micros) AS ended,
           unnest(generate_series(min(micros) // 86400000000, max(micros) // 86400000000)) AS day
    FROM numbered
    GROUP BY driver_id, stretch
), pieces AS (
    SELECT *, (least(ended, (day + 1) * 86400000000) - greatest(began, day * 86400000000)) / 1e6 AS length
    FROM days
)
SELECT driver_id, DATE '1970-01-01' + CAST(day AS INT) AS work_date, count(*) AS stretches,
       sum(length) AS driving_seconds, max(length) AS longest_seconds
FROM pieces
WHERE length > 0
GROUP BY ALL
