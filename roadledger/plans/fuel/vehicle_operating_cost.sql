-- Receipts and driver rates per vehicle and month.
-- uses: daily_roster
WITH fuel AS (
    SELECT vin, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
           coalesce(sum(fuel_cost), 0) AS fuel_cost,
           last(odometer_km ORDER BY transaction_date, odometer_km) FILTER (odometer_km IS NOT NULL)
           - first(odometer_km ORDER BY transaction_date, odometer_km) FILTER (odometer_km IS NOT NULL) AS gain
    FROM (SELECT DISTINCT * FROM fuel_receipts)
    WHERE vin IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2
), wages AS (
    SELECT vin, CAST(date_trunc('month', roster_date) AS DATE) AS month_start, sum(daily_rate) AS paid
    FROM daily_roster
    GROUP BY ALL
)
SELECT vin, month_start, fuel_cost, coalesce(paid, 0) AS driver_cost, if(gain > 0, gain, NULL) AS distance_km,
       (fuel_cost + driver_cost) / distance_km AS cost_per_km
FROM fuel LEFT JOIN wages USING (vin, month_start)
