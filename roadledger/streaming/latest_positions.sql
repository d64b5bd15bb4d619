-- Each vehicle's newest valid position that does not lie in the future.
-- uses: received_events
SELECT vehicle_id AS vin, message_id, topic, event_ts, driver_id, latitude, longitude, speed_kmph
FROM received_events
WHERE vehicle_id IS NOT NULL AND epoch_us(event_ts) - epoch_us(received_at) <= 900e6
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_ts DESC, message_id DESC) = 1
