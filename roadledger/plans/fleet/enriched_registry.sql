-- The latest snapshot's vehicles with their model's values.
SELECT vin, r.model, mfg_year, coalesce(r.fuel_type, m.fuel_type) AS fuel_type, baseline_kmpl
FROM vehicle_registry r
LEFT JOIN vehicle_models m ON r.model = m.model
WHERE vin IS NOT NULL AND dt = (SELECT max(dt) FROM vehicle_registry)
QUALIFY row_number() OVER (
    PARTITION BY vin ORDER BY r.model NULLS LAST, mfg_year NULLS LAST, r.fuel_type NULLS LAST) = 1
