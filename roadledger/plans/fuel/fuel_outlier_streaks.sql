-- Three or more poor fills with no sound one between them.
-- uses: flagged_fills
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT is_outlier) OVER (
               PARTITION BY vin
               ORDER BY fill_time, transaction_id NULLS FIRST, odometer_reading, fuel_liters) AS sound_so_far
    FROM flagged_fills
    WHERE is_outlier IS NOT NULL
)
SELECT vin, min(fill_time) AS first_fill, max(fill_time) AS last_fill, count(*) AS fills,
       min(kmpl / baseline_kmpl) AS worst_ratio
FROM numbered
WHERE is_outlier
GROUP BY vin, sound_so_far
HAVING count(*) >= 3
