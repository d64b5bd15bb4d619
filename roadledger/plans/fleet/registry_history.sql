-- Runs of consecutive snapshots in which a vehicle is present and the same.
WITH snapshots AS (
    SELECT dt, row_number() OVER (ORDER BY dt) AS number FROM (SELECT DISTINCT dt FROM vehicle_registry)
), sightings AS (
    SELECT vin, model, mfg_year, fuel_type, dt, number
    FROM vehicle_registry JOIN snapshots USING (dt)
    WHERE vin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vin, dt ORDER BY model NULLS LAST, mfg_year NULLS LAST, fuel_type NULLS LAST) = 1
), numbered AS (
    SELECT *, number - row_number() OVER (PARTITION BY vin, model, mfg_year, fuel_type ORDER BY dt) AS run
    FROM sightings
), runs AS (
    SELECT vin, model, mfg_year, fuel_type, run, min(dt) AS valid_from, max(number) + 1 AS next_number
    FROM numbered
    GROUP BY ALL
)
SELECT r.vin, r.model, r.mfg_year, r.fuel_type, valid_from, s.dt AS valid_to,
       CASE WHEN later.vin IS NOT NULL THEN 'changed' WHEN s.dt IS NOT NULL THEN 'removed' END AS end_reason
FROM runs r
LEFT JOIN snapshots s ON s.number = next_number
LEFT JOIN sightings later ON later.vin = r.vin AND later.number = next_number
