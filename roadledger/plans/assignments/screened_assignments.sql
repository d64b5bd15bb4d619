-- Every row of the assignment file with the first thing that is wrong with it.
-- uses: assignment_claims
SELECT vin, driver_id, daily_rate, date_text, start_date AS assignment_date,
       CASE WHEN vin IS NULL THEN 'no_vin'
            WHEN start_date IS NULL THEN 'bad_date'
            WHEN driver_id IS NULL THEN 'no_driver'
            WHEN daily_rate IS NULL OR daily_rate <= 0 THEN 'bad_rate'
            ELSE 'accepted' END AS verdict
FROM assignment_claims
