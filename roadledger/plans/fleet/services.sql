-- One service per vehicle and day.
SELECT vin, service_date, min(service_type) AS service_type
FROM maintenance_schedules
WHERE vin IS NOT NULL AND service_date IS NOT NULL
GROUP BY vin, service_date
