-- Every row of the assignment file with its date read.
SELECT vin, driver_id, daily_rate, assignment_date AS date_text, dt,
       TRY_CAST(regexp_extract(assignment_date, '^ *(\d{4}-\d{2}-\d{2})([ T].*)?$', 1) AS DATE) AS start_date
FROM vehicle_assignments
