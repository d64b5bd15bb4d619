-- Each vehicle with an open assignment or a fill, with that assignment and its latest odometer.
-- uses: feed_history, latest_odometers
SELECT vin, driver_id, daily_rate, region, start_timestamp, odometer_km
FROM (FROM feed_history WHERE end_timestamp IS NULL)
FULL JOIN (SELECT DISTINCT vin FROM fuel_transactions WHERE vin IS NOT NULL) USING (vin)
LEFT JOIN latest_odometers USING (vin)
