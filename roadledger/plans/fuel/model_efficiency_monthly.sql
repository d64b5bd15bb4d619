-- Mileage per model and month.
-- uses: flagged_fills
SELECT model, CAST(date_trunc('month', fill_time AT TIME ZONE 'UTC') AS DATE) AS month_start, baseline_kmpl,
       count(*) AS fills, count(DISTINCT vin) AS vehicles, sum(distance_km) / sum(fuel_liters) AS fleet_kmpl,
       median(kmpl) AS median_kmpl, count(*) FILTER (is_outlier) AS outliers
FROM flagged_fills
WHERE kmpl IS NOT NULL
GROUP BY ALL
