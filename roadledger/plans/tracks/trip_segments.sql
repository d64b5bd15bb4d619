-- Tracks cut at gaps of more than ten minutes.
-- uses: linked_points
WITH numbered AS (
    SELECT *, count(*) FILTER (step_seconds > 600) OVER (PARTITION BY vin ORDER BY event_ts) AS trip
    FROM linked_points
)
SELECT vin, min(event_ts) AS start_ts, max(event_ts) AS end_ts, first(driver_id ORDER BY event_ts) AS driver_id,
       arg_min(latitude, event_ts) AS start_lat, arg_min(longitude, event_ts) AS start_lon,
       arg_max(latitude, event_ts) AS end_lat, arg_max(longitude, event_ts) AS end_lon,
       count(*) AS points, sum(if(is_driven, step_km, 0)) AS distance_km
FROM numbered
GROUP BY vin, trip
HAVING count(*) > 1
