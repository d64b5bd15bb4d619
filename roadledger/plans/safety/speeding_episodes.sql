-- Runs of a vehicle's pings above the limit, at most five minutes apart.
WITH readings AS (
    SELECT vehicle_id AS vin, event_ts, driver_id, speed_kmph
    FROM gps_pings
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL AND speed_kmph BETWEEN 0 AND 250
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_ts ORDER BY ping_id) = 1
), gaps AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY vin ORDER BY event_ts) AS gap
    FROM readings
), numbered AS (
    SELECT *, count(*) FILTER (speed_kmph <= 110 OR gap > 300e6) OVER (PARTITION BY vin ORDER BY event_ts) AS run
    FROM gaps
)
SELECT vin, min(event_ts) AS start_ts, max(event_ts) AS end_ts, first(driver_id ORDER BY event_ts) AS driver_id,
       count(*) AS pings, max(speed_kmph) AS max_speed
FROM numbered
WHERE speed_kmph > 110
GROUP BY vin, run
