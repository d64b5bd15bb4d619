-- Judged fills per driver who held the vehicle at the time.
-- uses: flagged_fills, timed_feed_history
SELECT driver_id, count(*) AS fills, count(*) FILTER (is_outlier) AS outliers,
       sum(if(is_outlier, fuel_liters - distance_km / baseline_kmpl, 0)) AS excess_liters
FROM flagged_fills f
LEFT JOIN timed_feed_history h
  ON f.vin = h.vin AND valid_from <= fill_time AND fill_time < coalesce(valid_to, 'infinity')
WHERE is_outlier IS NOT NULL
GROUP BY driver_id
