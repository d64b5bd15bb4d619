-- The assignment that a vehicle holds after each of its picks, applied one at a time.
-- uses: daily_picks
WITH RECURSIVE picks AS (
    SELECT vin, run_date, row_number() OVER (PARTITION BY vin ORDER BY run_date) AS step,
           struct_pack(driver_id, daily_rate, region, start_timestamp) AS pick
    FROM daily_picks
), walk AS (
    SELECT vin, CAST(0 AS BIGINT) AS step, CAST(NULL AS DATE) AS run_date,
           struct_pack(driver_id, daily_rate, region, start_timestamp) AS held
    FROM (SELECT DISTINCT vin FROM picks) LEFT JOIN vehicle_state USING (vin)
    UNION ALL
    SELECT p.vin, p.step, p.run_date, if(w.held.driver_id = p.pick.driver_id, w.held, p.pick)
    FROM walk w JOIN picks p ON p.vin = w.vin AND p.step = w.step + 1
)
SELECT * FROM walk
