-- The history of every day on which a vehicle got rows, condensed to the stretches in which a version stood.
-- uses: assignment_claims
WITH winners AS (
    SELECT day, c.vin, driver_id, daily_rate, start_date
    FROM assignment_claims c
    JOIN (SELECT DISTINCT vin, dt AS day FROM vehicle_assignments) d ON c.vin IS NOT DISTINCT FROM d.vin AND dt <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, c.vin, start_date ORDER BY daily_rate DESC NULLS LAST, driver_id NULLS LAST) = 1
), histories AS (
    SELECT *, lead(start_date) OVER (PARTITION BY day, vin ORDER BY start_date NULLS FIRST) AS end_date FROM winners
), compared AS (
    SELECT *, CASE WHEN lag(day) OVER version IS NULL THEN 'inserted'
                   WHEN lag(driver_id) OVER version IS DISTINCT FROM driver_id
                     OR lag(daily_rate) OVER version IS DISTINCT FROM daily_rate THEN 'overruled'
                   WHEN lag(end_date) OVER version IS NULL AND end_date IS NOT NULL THEN 'closed'
                   WHEN lag(end_date) OVER version <> end_date THEN 'shortened' END AS revision
    FROM histories
    WINDOW version AS (PARTITION BY vin, start_date ORDER BY day)
)
SELECT vin, driver_id, daily_rate, start_date, end_date, if(end_date IS NULL, 'IN-TRANSIT', 'ARCHIVED') AS status,
       day AS known_from, lead(day) OVER (PARTITION BY vin, start_date ORDER BY day) AS known_to, revision
FROM compared
WHERE revision IS NOT NULL
