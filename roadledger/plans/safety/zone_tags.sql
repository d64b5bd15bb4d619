-- The first zone that contains each ping.
WITH matched AS (
    SELECT ping_id, min(zone_order) AS zone_order
    FROM gps_pings
    JOIN restricted_zones ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_long AND max_long
    GROUP BY ping_id
)
SELECT ping_id, zone_order IS NOT NULL AS is_restricted_zone, zone_order, zone_name
FROM gps_pings LEFT JOIN matched USING (ping_id) LEFT JOIN restricted_zones USING (zone_order)
