-- Whether each message is archived, or why not.
-- uses: received_events
SELECT message_id, topic, vehicle_id, event_ts,
       CASE WHEN coalesce(event_type, vehicle_id, driver_id) IS NULL
                 AND coalesce(latitude, longitude, speed_kmph) IS NULL AND event_ts IS NULL THEN 'unreadable'
            WHEN vehicle_id IS NULL THEN 'no_vehicle'
            WHEN event_ts IS NULL THEN 'no_time'
            WHEN epoch_us(event_ts) - epoch_us(received_at) > 900e6 THEN 'future'
            WHEN epoch_us(received_at) - epoch_us(event_ts) > 900e6 THEN 'late'
            ELSE 'on_time' END AS outcome
FROM received_events
