-- Telemetry speed over GPS speed per vehicle, in the minutes that both units saw it driving.
-- uses: received_events
WITH minutes AS (
    SELECT vehicle_id AS vin, max(speed_kmph) FILTER (topic = 'gps') AS gps_speed,
           max(speed_kmph) FILTER (topic = 'telemetry') AS telemetry_speed
    FROM received_events
    WHERE event_ts IS NOT NULL AND vehicle_id IS NOT NULL AND speed_kmph BETWEEN 0 AND 250
    GROUP BY vin, floor(epoch(event_ts) / 60)
)
SELECT vin, count(*) AS matched_minutes, count(*) FILTER (abs(gps_speed - telemetry_speed) > 10) AS disagreeing_minutes,
       sum(telemetry_speed) / sum(gps_speed) AS speed_factor,
       if(matched_minutes >= 10, abs(speed_factor - 1) > 0.05, NULL) AS is_miscalibrated
FROM minutes
WHERE gps_speed >= 20 AND telemetry_speed IS NOT NULL
GROUP BY vin
