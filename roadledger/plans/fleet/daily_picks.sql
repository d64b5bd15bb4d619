-- The sheet that names each vehicle's driver on each run date.
SELECT vin, run_date, driver_id, daily_rate, region, CAST(epoch(run_date) AS BIGINT) AS start_timestamp
FROM trip_sheets
WHERE vin IS NOT NULL AND driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vin, run_date ORDER BY daily_rate DESC NULLS LAST, driver_id, region NULLS LAST) = 1
