-- Each distinct fill with each finding against it.
-- uses: fuel_efficiency
WITH checked AS (
    SELECT *, unnest([
        if(EXISTS (FROM fuel_efficiency o WHERE o.transaction_id = f.transaction_id
                   AND (o.vin, o.fill_time, o.fuel_liters, o.odometer_reading)
                       IS DISTINCT FROM (f.vin, f.fill_time, f.fuel_liters, f.odometer_reading)),
           'reused_id', NULL),
        if(fuel_liters > 0, NULL, 'bad_liters'),
        if(EXISTS (FROM fuel_efficiency o WHERE o.vin = f.vin AND o.fuel_liters = f.fuel_liters
                   AND o.transaction_id <> f.transaction_id
                   AND abs(epoch_us(o.fill_time) - epoch_us(f.fill_time)) <= 600e6),
           'double_charge', NULL),
        if(distance_km < 0, 'odometer_back', NULL)]) AS finding
    FROM fuel_efficiency f
)
SELECT * EXCLUDE (distance_km, kmpl) FROM checked WHERE finding IS NOT NULL
