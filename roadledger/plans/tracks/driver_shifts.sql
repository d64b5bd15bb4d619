-- Each driver's movement cut at pauses of more than four hours.
WITH gaps AS (
    SELECT driver_id, event_ts,
           (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY driver_id ORDER BY event_ts)) / 3600e6
               AS pause_hours
    FROM (SELECT DISTINCT driver_id, event_ts FROM gps_pings WHERE speed_kmph BETWEEN 3 AND 250)
    WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause_hours > 4) OVER (PARTITION BY driver_id ORDER BY event_ts) AS shift FROM gaps
)
SELECT driver_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       first(pause_hours ORDER BY event_ts) AS rest_hours, rest_hours < 11 AS is_short_rest
FROM numbered
GROUP BY driver_id, shift
