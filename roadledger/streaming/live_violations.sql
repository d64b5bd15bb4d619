-- The fact rows of the GPS topic, without their ingestion time.
-- uses: zoned_events
SELECT vehicle_id AS vin, driver_id, speed_kmph, latitude, longitude, event_ts AS event_timestamp,
       is_overspeeding, is_restricted_zone, zone_name, is_violation
FROM zoned_events
WHERE is_violation
