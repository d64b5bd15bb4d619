-- Runs of a vehicle's track points in one zone.
-- uses: linked_points, zone_tags
WITH marked AS (
    SELECT *, step_seconds > 600
              OR zone_order IS DISTINCT FROM lag(zone_order) OVER (PARTITION BY vin ORDER BY event_ts) AS opens
    FROM linked_points JOIN zone_tags USING (ping_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vin ORDER BY event_ts) AS visit FROM marked
)
SELECT vin, zone_order, zone_name, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS dwell_seconds, count(*) AS points
FROM numbered
WHERE is_restricted_zone
GROUP BY vin, visit, zone_order, zone_name
