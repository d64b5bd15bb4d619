-- The vehicle state after all trip sheets.
-- uses: held_assignments, running_odometer
WITH assignments AS (
    SELECT vin, arg_max(held, step) AS held FROM held_assignments GROUP BY vin
), odometers AS (
    SELECT vin, max(odometer_reading) AS reading FROM running_odometer GROUP BY vin
)
SELECT vin, unnest(coalesce(held, struct_pack(driver_id, daily_rate, region, start_timestamp))),
       coalesce(reading, odometer_km) AS odometer_km
FROM vehicle_state FULL JOIN (FROM odometers LEFT JOIN assignments USING (vin)) USING (vin)
