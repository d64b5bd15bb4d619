-- Vehicles named after the lowest one that they reach through shared drivers.
WITH RECURSIVE links AS (
    SELECT DISTINCT vin, driver_id FROM vehicle_assignments WHERE vin IS NOT NULL AND driver_id IS NOT NULL
), shared AS (
    SELECT DISTINCT a.vin, b.vin AS other FROM links a JOIN links b USING (driver_id)
), reach AS (
    SELECT vin, vin AS origin FROM links
    UNION
    SELECT other, origin FROM reach JOIN shared USING (vin) WHERE origin < other
), members AS (
    SELECT vin, min(origin) AS pool_id FROM reach GROUP BY vin
), pools AS (
    SELECT pool_id, count(DISTINCT vin) AS pool_vehicles, count(DISTINCT driver_id) AS pool_drivers
    FROM members JOIN links USING (vin)
    GROUP BY pool_id
)
SELECT vin, pool_id, pool_vehicles, pool_drivers FROM members JOIN pools USING (pool_id)
