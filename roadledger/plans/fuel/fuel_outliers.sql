-- The columns of the outlier report.
-- uses: flagged_fills
SELECT transaction_id, vin, fill_time, model, kmpl, baseline_kmpl, is_outlier FROM flagged_fills
