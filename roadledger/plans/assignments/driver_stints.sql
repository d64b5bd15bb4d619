-- Runs of a vehicle's versions with the same driver.
-- uses: asset_history
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY start_date)
              - row_number() OVER (PARTITION BY vin, driver_id ORDER BY start_date) AS stint
    FROM asset_history
    WHERE vin IS NOT NULL AND start_date IS NOT NULL
)
SELECT vin, driver_id, min(n.start_date) AS start_date, last(n.end_date ORDER BY n.start_date) AS end_date,
       count(*) AS versions, min(daily_rate) AS min_rate, max(daily_rate) AS max_rate
FROM numbered n
GROUP BY vin, driver_id, stint
