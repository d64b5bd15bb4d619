-- The carried registry snapshot of each day that has neither one of its own nor trip sheets.
WITH days AS (
    SELECT CAST(unnest(generate_series(min(dt), DATE '2025-01-10', INTERVAL 1 DAY)) AS DATE) AS day
    FROM vehicle_registry
    EXCEPT SELECT dt FROM vehicle_registry
    EXCEPT SELECT run_date FROM trip_sheets
)
SELECT day AS dt, vin, r.model, mfg_year, coalesce(r.fuel_type, m.fuel_type) AS fuel_type
FROM (SELECT day, (SELECT max(dt) FROM vehicle_registry WHERE dt < day) AS carried FROM days)
JOIN vehicle_registry r ON r.dt = carried
LEFT JOIN vehicle_models m ON r.model = m.model
WHERE vin IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY day, vin ORDER BY r.model NULLS LAST, mfg_year NULLS LAST, r.fuel_type NULLS LAST) = 1
