-- Each vehicle's staffed days within the tracked period, split by whether it moved.
-- uses: asset_history
WITH tracked AS (
    SELECT vehicle_id AS vin, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
           coalesce(bool_or(speed_kmph BETWEEN 3 AND 250), false) AS moved
    FROM gps_pings
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
), period AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT day FROM tracked GROUP BY day QUALIFY count(*) >= 0.2 * max(count(*)) OVER ())
), staffed AS (
    SELECT vin, day, daily_rate, vin IN (SELECT vin FROM tracked JOIN period USING (day)) AS is_tracked
    FROM asset_history JOIN period ON start_date <= day AND day < coalesce(end_date, DATE '9999-12-31')
    WHERE vin IS NOT NULL AND driver_id IS NOT NULL
)
SELECT vin, count(*) AS staffed_days, is_tracked, if(is_tracked, count(*) FILTER (moved), NULL) AS driven_days,
       if(is_tracked, coalesce(sum(daily_rate) FILTER (moved IS NOT TRUE), 0), NULL) AS idle_pay,
       driven_days / staffed_days AS utilisation
FROM staffed LEFT JOIN tracked USING (vin, day)
GROUP BY vin, is_tracked
