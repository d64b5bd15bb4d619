-- Rows per table and number of days between their own date and their landing.
-- uses: assignment_claims
WITH delays AS (
    SELECT 'vehicle_assignments' AS source_table, dt - start_date AS days_late FROM assignment_claims
    UNION ALL
    SELECT 'assignment_feed',
           dt - CAST(to_timestamp(coalesce(end_timestamp, start_timestamp)) AT TIME ZONE 'UTC' AS DATE)
    FROM assignment_feed
    UNION ALL
    SELECT 'fuel_transactions', dt - CAST(fill_time AT TIME ZONE 'UTC' AS DATE) FROM fuel_transactions
)
SELECT DISTINCT source_table, CAST(days_late AS INT) AS days_late,
       count(*) OVER (PARTITION BY source_table, days_late) AS row_count,
       cume_dist() OVER (PARTITION BY source_table ORDER BY days_late) AS share_landed
FROM delays
WHERE days_late IS NOT NULL
