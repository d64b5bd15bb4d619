-- The best claim per vehicle and day, lasting until the vehicle's next.
-- uses: assignment_claims
WITH winners AS (
    SELECT vin, driver_id, daily_rate, start_date
    FROM assignment_claims
    QUALIFY row_number() OVER (
        PARTITION BY vin, start_date ORDER BY daily_rate DESC NULLS LAST, driver_id NULLS LAST) = 1
)
SELECT *, lead(start_date) OVER (PARTITION BY vin ORDER BY start_date NULLS FIRST) AS end_date,
       if(end_date IS NULL, 'IN-TRANSIT', 'ARCHIVED') AS status
FROM winners
