-- Differences between the saved state and the landed files.
-- uses: feed_history, latest_odometers
WITH compared AS (
    SELECT coalesce(s.vin, h.vin) AS vin, s.vin IS NOT NULL AS has_state, h.vin IS NOT NULL AS is_open,
           s.driver_id AS state_driver, h.driver_id AS feed_driver,
           s.odometer_km AS state_odometer, o.odometer_km AS fuel_odometer,
           unnest(['no_state', 'driver', 'odometer']) AS finding
    FROM vehicle_state s
    FULL JOIN (FROM feed_history WHERE end_timestamp IS NULL) h ON s.vin = h.vin
    LEFT JOIN latest_odometers o ON o.vin = coalesce(s.vin, h.vin)
)
SELECT vin, finding, state_driver, feed_driver, state_odometer, fuel_odometer
FROM compared
WHERE CASE finding WHEN 'no_state' THEN NOT has_state
                   WHEN 'driver' THEN has_state AND is_open AND state_driver IS DISTINCT FROM feed_driver
                   ELSE abs(state_odometer - fuel_odometer) > 0.05 END
