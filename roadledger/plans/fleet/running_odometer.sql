-- The saved odometer plus the legs so far. Going through text rounds a number as it is written.
WITH legs AS (
    SELECT DISTINCT transaction_id, vin, run_date, fill_time, distance_km, fuel_liters
    FROM trip_sheets
    WHERE vin IS NOT NULL
)
SELECT legs.*,
       CAST(CAST(CAST(coalesce(odometer_km, 0) AS VARCHAR) AS DECIMAL(18, 1))
            + sum(CAST(CAST(greatest(distance_km, 0) AS VARCHAR) AS DECIMAL(18, 1))) OVER (
                PARTITION BY vin
                ORDER BY run_date, fill_time NULLS FIRST, transaction_id NULLS FIRST,
                         distance_km NULLS FIRST, fuel_liters NULLS FIRST) AS DOUBLE) AS odometer_reading
FROM legs LEFT JOIN vehicle_state USING (vin)
