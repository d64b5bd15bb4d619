-- The steps between consecutive track points.
-- uses: linked_points
SELECT vin, from_ts, event_ts AS to_ts, step_seconds, step_km, is_jump, is_driven
FROM linked_points
WHERE from_ts IS NOT NULL
