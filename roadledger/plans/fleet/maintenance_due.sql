-- Each current vehicle's services on either side of the latest snapshot.
-- uses: services
WITH vehicles AS (
    SELECT DISTINCT vin, dt AS today
    FROM vehicle_registry
    WHERE vin IS NOT NULL AND dt = (SELECT max(dt) FROM vehicle_registry)
), dated AS (
    SELECT *,
           (SELECT max(service_date) FROM services s WHERE s.vin = v.vin AND service_date <= today) AS last_service,
           (SELECT min(service_date) FROM services s WHERE s.vin = v.vin AND service_date > today) AS next_service
    FROM vehicles v
), readings AS (
    SELECT vin, CAST(fill_time AT TIME ZONE 'UTC' AS DATE) AS day, odometer_reading AS km FROM fuel_transactions
    UNION ALL
    SELECT vin, transaction_date, odometer_km FROM fuel_receipts
), driven AS (
    SELECT vin, last(km ORDER BY day, km) - first(km ORDER BY day, km) AS gain
    FROM dated JOIN readings USING (vin)
    WHERE km IS NOT NULL AND day BETWEEN last_service AND today
    GROUP BY vin
)
SELECT d.vin, last_service, next_service, service_type AS next_type,
       coalesce(next_service - today <= 14, false) AS due_soon, if(gain >= 0, gain, NULL) AS km_since_service
FROM dated d
LEFT JOIN services s ON s.vin = d.vin AND service_date = next_service
LEFT JOIN driven ON driven.vin = d.vin
