-- Everything known about a vehicle on each day on which it was tracked.
-- uses: flagged_pings, track_steps, asset_history, fuel_efficiency
WITH days AS (
    SELECT vehicle_id AS vin, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
           count(*) AS pings, count(*) FILTER (is_violation) AS violations
    FROM flagged_pings
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT d.vin, event_date, driver_id, daily_rate, pings, violations,
       (SELECT coalesce(sum(step_km), 0) FROM track_steps s
        WHERE s.vin = d.vin AND is_driven AND CAST(to_ts AT TIME ZONE 'UTC' AS DATE) = event_date) AS distance_km,
       (SELECT coalesce(sum(f.fuel_liters), 0) FROM fuel_efficiency f
        WHERE f.vin = d.vin AND f.fuel_liters > 0
          AND CAST(fill_time AT TIME ZONE 'UTC' AS DATE) = event_date) AS fuel_liters,
       EXISTS (FROM maintenance_schedules m WHERE m.vin = d.vin AND service_date = event_date) AS service_planned
FROM days d
LEFT JOIN asset_history h
  ON h.vin = d.vin AND start_date <= event_date AND (end_date IS NULL OR event_date < end_date)
