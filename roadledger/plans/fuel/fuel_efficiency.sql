-- Each distinct fill with the odometer gain since the vehicle's previous one.
WITH fills AS (
    SELECT DISTINCT transaction_id, vin, fill_time, fuel_liters, odometer_reading FROM fuel_transactions
), gains AS (
    SELECT *, odometer_reading - lag(odometer_reading) OVER (
               PARTITION BY vin
               ORDER BY fill_time, transaction_id NULLS FIRST, odometer_reading NULLS FIRST,
                        fuel_liters NULLS FIRST) AS distance_km
    FROM fills
    WHERE vin IS NOT NULL AND fill_time IS NOT NULL
    UNION ALL
    SELECT *, NULL FROM fills WHERE vin IS NULL OR fill_time IS NULL
)
SELECT *, if(distance_km >= 0 AND fuel_liters > 0, distance_km / fuel_liters, NULL) AS kmpl FROM gains
