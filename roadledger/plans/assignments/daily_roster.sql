-- The version in force for each vehicle and day.
-- uses: asset_history, quarter_days
SELECT vin, day AS roster_date, driver_id, daily_rate, CAST(day - start_date AS INT) AS days_carried
FROM asset_history
JOIN quarter_days ON start_date <= day AND day < coalesce(end_date, DATE '9999-12-31')
WHERE vin IS NOT NULL
