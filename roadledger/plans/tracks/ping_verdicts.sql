-- Why each ping is or is not a track point.
-- uses: placed_pings, track_points
SELECT ping_id, vehicle_id AS vin, event_ts,
       CASE WHEN vehicle_id IS NULL THEN 'no_vehicle'
            WHEN event_ts IS NULL THEN 'no_time'
            WHEN ping_id NOT IN (SELECT ping_id FROM placed_pings) THEN 'bad_position'
            WHEN ping_id NOT IN (SELECT ping_id FROM track_points) THEN 'repeat'
            ELSE 'kept' END AS verdict
FROM gps_pings
