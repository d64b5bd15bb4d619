-- Vehicle ids that no snapshot has, with the registered id of the same spelling.
WITH mentions AS (
    SELECT 'gps_pings' AS source_table, vehicle_id AS vin FROM gps_pings
    UNION ALL SELECT 'vehicle_assignments', vin FROM vehicle_assignments
    UNION ALL SELECT 'assignment_feed', vin FROM assignment_feed
    UNION ALL SELECT 'fuel_transactions', vin FROM fuel_transactions
    UNION ALL SELECT 'fuel_receipts', vin FROM fuel_receipts
    UNION ALL SELECT 'maintenance_schedules', vin FROM maintenance_schedules
    UNION ALL SELECT 'vehicle_state', vin FROM vehicle_state
    UNION ALL SELECT 'trip_sheets', vin FROM trip_sheets
    UNION ALL SELECT NULL, vin FROM vehicle_registry
), counted AS (
    SELECT source_table, vin, count(*) AS row_count,
           translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM mentions
    GROUP BY ALL
), registered AS (
    SELECT vin, spelling FROM counted WHERE source_table IS NULL
)
SELECT source_table, vin, row_count,
       (SELECT min(r.vin) FROM registered r WHERE r.spelling = c.spelling) AS suggested_vin
FROM counted c
WHERE source_table IS NOT NULL AND NOT EXISTS (FROM registered r WHERE r.vin = c.vin)
