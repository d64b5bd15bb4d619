-- The fact rows of the ping archive, without their ingestion time.
-- uses: flagged_pings
SELECT ping_id, vehicle_id AS vin, driver_id, speed_kmph, latitude, longitude, event_ts AS event_timestamp,
       is_overspeeding, is_restricted_zone, zone_name, is_violation
FROM flagged_pings
WHERE is_violation
