-- A segment meets a rectangle if their bounding boxes touch and its corners are not all on one side of it.
-- uses: linked_points
WITH cores AS (
    SELECT *, min_lat + 1e-7 AS south, max_lat - 1e-7 AS north, min_long + 1e-7 AS west, max_long - 1e-7 AS east
    FROM restricted_zones
    WHERE south <= north AND west <= east
), near AS (
    SELECT *, [(corner[1] - from_lat) * (longitude - from_lon) - (corner[2] - from_lon) * (latitude - from_lat)
               FOR corner IN [[south, west], [south, east], [north, west], [north, east]]] AS sides
    FROM linked_points
    JOIN cores ON least(from_lat, latitude) <= north AND greatest(from_lat, latitude) >= south
              AND least(from_lon, longitude) <= east AND greatest(from_lon, longitude) >= west
    WHERE is_driven
)
SELECT vin, from_ts, event_ts AS to_ts, zone_order, zone_name
FROM near
WHERE list_min(sides) <= 0 AND list_max(sides) >= 0
  AND NOT (from_lat BETWEEN min_lat AND max_lat AND from_lon BETWEEN min_long AND max_long)
  AND NOT (latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_long AND max_long)
