-- Each GPS event with the first zone that contains it, and whether it came within 15 minutes of its time.
-- uses: received_events
WITH gps AS (
    SELECT *, abs(epoch_us(event_ts) - epoch_us(received_at)) <= 900e6 AS is_timely
    FROM received_events
    WHERE topic = 'gps'
), matched AS (
    SELECT message_id, min(zone_order) AS zone_order
    FROM gps
    JOIN restricted_zones ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_long AND max_long
    GROUP BY message_id
)
SELECT gps.*, zone_order, zone_name, speed_kmph > 110 AS is_overspeeding,
       zone_order IS NOT NULL AS is_restricted_zone, is_overspeeding OR is_restricted_zone AS is_violation
FROM gps LEFT JOIN matched USING (message_id) LEFT JOIN restricted_zones USING (zone_order)
