-- The reading of each vehicle's latest fill.
SELECT vin, first(odometer_reading ORDER BY fill_time DESC, odometer_reading DESC) AS odometer_km
FROM fuel_transactions
WHERE fill_time IS NOT NULL AND odometer_reading IS NOT NULL
GROUP BY vin
