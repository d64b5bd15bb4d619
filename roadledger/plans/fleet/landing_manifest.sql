-- Landed rows per asset on every day from the first landing to the last.
WITH landed AS (
    SELECT 'vehicle_registry' AS asset, dt FROM vehicle_registry
    UNION ALL SELECT 'vehicle_assignment', dt FROM assignment_feed
    UNION ALL SELECT 'maintenance_schedules', dt FROM maintenance_schedules
    UNION ALL SELECT 'fuel_transactions', dt FROM fuel_transactions
), days AS (
    SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM landed
), entries AS (
    SELECT unnest(['vehicle_registry', 'vehicle_assignment', 'maintenance_schedules', 'fuel_transactions']) AS asset,
           dt
    FROM days
)
SELECT e.asset, e.dt, count(l.dt) AS row_count,
       count(l.dt) = 0 AND CASE e.asset
           WHEN 'vehicle_assignment' THEN false
           WHEN 'maintenance_schedules' THEN month(e.dt) = 1 AND day(e.dt) = 1
           ELSE EXISTS (FROM landed earlier WHERE earlier.asset = e.asset AND earlier.dt <= e.dt)
       END AS is_missing
FROM entries e
LEFT JOIN landed l ON l.asset = e.asset AND l.dt = e.dt
GROUP BY e.asset, e.dt
