-- The fuel table as its landed files hold it. Going through text rounds a number as it is written.
SELECT dt, transaction_id, vin,
       CAST(CAST(CAST(fuel_liters AS VARCHAR) AS DECIMAL(18, 2)) AS DOUBLE) AS fuel_liters,
       CAST(CAST(CAST(odometer_reading AS VARCHAR) AS DECIMAL(18, 1)) AS DOUBLE) AS odometer_reading,
       strftime(fill_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time_text
FROM fuel_transactions
