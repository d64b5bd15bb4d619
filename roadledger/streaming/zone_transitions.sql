-- An exit and an entry wherever a vehicle's zone differs from that of its previous event.
-- uses: zoned_events
WITH points AS (
    SELECT vehicle_id AS vin, event_ts, zone_order
    FROM zoned_events
    WHERE is_timely AND vehicle_id IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_ts ORDER BY message_id) = 1
), changes AS (
    SELECT *, lag(zone_order) OVER (PARTITION BY vin ORDER BY event_ts) AS old_zone
    FROM points
    QUALIFY zone_order IS DISTINCT FROM old_zone
)
SELECT vin, event_ts, transition, zone_order, zone_name
FROM (SELECT vin, event_ts, 'enter' AS transition, zone_order FROM changes
      UNION ALL SELECT vin, event_ts, 'exit', old_zone FROM changes)
JOIN restricted_zones USING (zone_order)
