-- The whole asset history, compared with that of the rows added up to the default opening day.
-- uses: assignment_claims, asset_history
WITH winners AS (
    SELECT vin, driver_id, daily_rate, start_date
    FROM assignment_claims
    WHERE dt <= DATE '2024-12-28'
    QUALIFY row_number() OVER (
        PARTITION BY vin, start_date ORDER BY daily_rate DESC NULLS LAST, driver_id NULLS LAST) = 1
), opening AS (
    SELECT *, lead(start_date) OVER (PARTITION BY vin ORDER BY start_date NULLS FIRST) AS end_date,
           true AS existed
    FROM winners
)
SELECT h.*,
       CASE WHEN o.existed IS NULL THEN 'inserted'
            WHEN h.driver_id IS DISTINCT FROM o.driver_id OR h.daily_rate IS DISTINCT FROM o.daily_rate
                 OR h.end_date IS DISTINCT FROM o.end_date THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM asset_history h
LEFT JOIN opening o ON h.vin IS NOT DISTINCT FROM o.vin AND h.start_date IS NOT DISTINCT FROM o.start_date
