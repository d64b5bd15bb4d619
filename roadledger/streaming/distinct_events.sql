-- The distinct timely readings of the GPS topic.
-- uses: zoned_events
SELECT DISTINCT vehicle_id, event_ts, driver_id, latitude, longitude, speed_kmph
FROM zoned_events
WHERE is_timely AND vehicle_id IS NOT NULL
