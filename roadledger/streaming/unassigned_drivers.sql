-- Telemetry whose driver is not the one assigned at the time.
-- uses: received_events, timed_feed_history
SELECT message_id, vin, event_ts, e.driver_id AS reported_driver, h.driver_id AS assigned_driver, region
FROM received_events e
JOIN timed_feed_history h
  ON vehicle_id = vin AND valid_from <= event_ts AND event_ts < coalesce(valid_to, 'infinity')
WHERE topic = 'telemetry' AND e.driver_id <> h.driver_id
