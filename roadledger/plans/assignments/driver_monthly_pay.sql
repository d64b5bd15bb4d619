-- The roster added up per driver and month.
-- uses: daily_roster
SELECT driver_id, CAST(date_trunc('month', roster_date) AS DATE) AS month_start,
       count(*) AS vehicle_days, count(DISTINCT roster_date) AS days_assigned, count(DISTINCT vin) AS vehicles,
       coalesce(sum(daily_rate), 0) AS pay, count(*) - count(daily_rate) AS unpriced_days
FROM daily_roster
WHERE driver_id IS NOT NULL
GROUP BY ALL
