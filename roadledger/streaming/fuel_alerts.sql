-- The poor fills among all that have landed.
-- uses: flagged_fills
SELECT transaction_id, vin, fill_time, kmpl, baseline_kmpl FROM flagged_fills WHERE is_outlier
