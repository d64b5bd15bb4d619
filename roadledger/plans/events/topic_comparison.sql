-- Both units' timely events per vehicle and minute.
-- uses: received_events
SELECT vehicle_id AS vin, to_timestamp(floor(epoch(event_ts) / 60) * 60) AS minute_ts,
       count(*) FILTER (topic = 'gps') AS gps_events, count(*) FILTER (topic = 'telemetry') AS telemetry_events,
       max(speed_kmph) FILTER (topic = 'gps') AS gps_speed,
       max(speed_kmph) FILTER (topic = 'telemetry') AS telemetry_speed,
       abs(gps_speed - telemetry_speed) > 10 AS disagrees
FROM received_events
WHERE abs(epoch_us(event_ts) - epoch_us(received_at)) <= 900e6
  AND vehicle_id IS NOT NULL AND speed_kmph BETWEEN 0 AND 250
GROUP BY vin, minute_ts
