-- The saved state plus the first pick of each vehicle that it lacks.
-- uses: daily_picks
SELECT *, false AS is_new FROM vehicle_state
UNION ALL
SELECT vin, driver_id, daily_rate, region, start_timestamp, 0, true
FROM daily_picks ANTI JOIN vehicle_state USING (vin)
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY run_date) = 1
