-- Mileage in the two weeks after a service over that in the two weeks before.
-- uses: services, fuel_efficiency
WITH nearby AS (
    SELECT vin, service_date, service_type, distance_km, fuel_liters,
           CAST(fill_time AT TIME ZONE 'UTC' AS DATE) - service_date AS days
    FROM services JOIN fuel_efficiency USING (vin)
    WHERE kmpl > 0 AND abs(days) <= 14
), ratios AS (
    SELECT service_type,
           (sum(distance_km) FILTER (days > 0) / sum(fuel_liters) FILTER (days > 0))
           / (sum(distance_km) FILTER (days < 0) / sum(fuel_liters) FILTER (days < 0)) AS ratio
    FROM nearby
    GROUP BY vin, service_date, service_type
)
SELECT service_type, count(*) AS services, median(ratio) AS median_ratio
FROM ratios
WHERE ratio IS NOT NULL
GROUP BY service_type
