-- Violations by day, model and zone, with subtotals.
-- uses: flagged_pings
WITH models AS (
    SELECT vin, min(model) AS model
    FROM vehicle_registry
    WHERE dt = (SELECT max(dt) FROM vehicle_registry)
    GROUP BY vin
), facts AS (
    SELECT *, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date
    FROM flagged_pings LEFT JOIN models ON vehicle_id = vin
    WHERE is_violation
)
SELECT CAST(3 - grouping(event_date) - grouping(model) - grouping(zone_name) AS INT) AS depth,
       event_date, model, zone_name, count(*) AS violations,
       count(*) FILTER (is_overspeeding) AS overspeed_pings, count(DISTINCT vehicle_id) AS vehicles
FROM facts
GROUP BY ROLLUP (event_date, model, zone_name)
