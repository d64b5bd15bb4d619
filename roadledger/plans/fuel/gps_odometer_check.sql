-- Odometer and tracked distance over the intervals between fills that have any driven step.
-- uses: fuel_efficiency, track_steps
WITH intervals AS (
    SELECT vin, distance_km, fill_time, lag(fill_time) OVER (
               PARTITION BY vin
               ORDER BY fill_time, transaction_id NULLS FIRST, odometer_reading NULLS FIRST,
                        fuel_liters NULLS FIRST) AS previous_time
    FROM fuel_efficiency
    WHERE fill_time IS NOT NULL
), tracked AS (
    SELECT i.vin, fill_time, distance_km, sum(step_km) AS tracked_km
    FROM intervals i
    JOIN track_steps s ON s.vin = i.vin AND to_ts > previous_time AND to_ts <= fill_time
    WHERE distance_km > 0 AND is_driven
    GROUP BY ALL
)
SELECT vin, count(*) AS tracked_intervals, sum(distance_km) AS odometer_km, sum(tracked_km) AS gps_km,
       gps_km / odometer_km AS tracked_share
FROM tracked
GROUP BY vin
