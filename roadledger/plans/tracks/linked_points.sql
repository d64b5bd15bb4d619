-- Each track point with the step from its predecessor, if it has one.
-- uses: track_points
WITH paired AS (
    SELECT *, lag(event_ts) OVER track AS from_ts,
           lag(latitude) OVER track AS from_lat, lag(longitude) OVER track AS from_lon
    FROM track_points
    WINDOW track AS (PARTITION BY vin ORDER BY event_ts)
)
SELECT *, (epoch_us(event_ts) - epoch_us(from_ts)) / 1e6 AS step_seconds,
       CASE WHEN from_ts IS NOT NULL THEN 12742 * asin(least(1, sqrt(
           pow(sin(radians(latitude - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(latitude))
             * pow(sin(radians(longitude - from_lon) / 2), 2)))) END AS step_km,
       step_km > 1 AND step_km / (step_seconds / 3600) > 250 AS is_jump,
       NOT is_jump AND step_seconds <= 600 AS is_driven
FROM paired
