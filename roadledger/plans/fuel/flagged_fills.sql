-- Each fill judged against its vehicle's baseline.
-- uses: fuel_efficiency, enriched_registry
SELECT f.*, model, baseline_kmpl, kmpl < 0.88e0 * baseline_kmpl AS is_outlier
FROM fuel_efficiency f LEFT JOIN enriched_registry USING (vin)
