-- The placed ping with the lowest id per vehicle and instant.
-- uses: placed_pings
SELECT ping_id, vehicle_id AS vin, event_ts, driver_id, latitude, longitude, speed_kmph
FROM placed_pings
WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_ts ORDER BY ping_id) = 1
