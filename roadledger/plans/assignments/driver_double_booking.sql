-- Pairs of one driver's versions that share at least a second.
-- uses: feed_history
SELECT a.driver_id, a.vin AS vin_a, b.vin AS vin_b,
       greatest(a.start_timestamp, b.start_timestamp) AS overlap_start,
       least(a.end_timestamp, b.end_timestamp) AS overlap_end
FROM feed_history a
JOIN feed_history b ON a.driver_id = b.driver_id AND a.vin < b.vin
WHERE overlap_end IS NULL OR overlap_start < overlap_end
