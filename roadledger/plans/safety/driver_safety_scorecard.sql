-- Violation rates per driver and week.
-- uses: flagged_pings
WITH weekly AS (
    SELECT driver_id, CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
           count(*) AS pings, count(*) FILTER (is_overspeeding) AS overspeed_pings,
           count(*) FILTER (is_restricted_zone) AS zone_pings, count(*) FILTER (is_violation) AS violations
    FROM flagged_pings
    WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, violations / pings AS violation_rate,
       rank() OVER (PARTITION BY week_start ORDER BY violations / pings DESC) AS week_rank
FROM weekly
