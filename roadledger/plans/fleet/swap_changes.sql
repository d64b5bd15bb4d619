-- A closing and an opening row for each change from one driver to another.
-- uses: held_assignments
WITH swaps AS (
    SELECT b.vin, b.run_date, a.held AS closed, b.held AS opened
    FROM held_assignments a
    JOIN held_assignments b ON a.vin = b.vin AND b.step = a.step + 1
    WHERE a.held.driver_id <> b.held.driver_id
)
SELECT vin, closed.driver_id, closed.start_timestamp, opened.start_timestamp AS end_timestamp,
       closed.daily_rate, closed.region, run_date AS dt, 'close' AS row_kind
FROM swaps
UNION ALL
SELECT vin, opened.driver_id, opened.start_timestamp, NULL, opened.daily_rate, opened.region, run_date, 'open'
FROM swaps
