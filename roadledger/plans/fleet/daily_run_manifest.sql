-- What the daily run lands on each run date when nothing is forced.
-- uses: enriched_registry, swap_changes, running_odometer, services
WITH runs AS (
    SELECT DISTINCT run_date AS dt, dayofyear(run_date) = 1 AS is_new_year FROM trip_sheets
)
SELECT dt, 'vehicle_registry' AS asset, (SELECT count(*) FROM enriched_registry) AS row_count, true AS landed
FROM runs
UNION ALL
SELECT dt, 'vehicle_assignment', count(vin), count(vin) > 0 FROM runs LEFT JOIN swap_changes USING (dt) GROUP BY dt
UNION ALL
SELECT dt, 'maintenance_schedules',
       (SELECT count(*) FROM services WHERE is_new_year AND year(service_date) = year(dt)), is_new_year
FROM runs
UNION ALL
SELECT dt, 'fuel_transactions', (SELECT count(*) FROM running_odometer WHERE run_date = dt), true FROM runs
