-- Drivers with ten or more violations in a trailing 24 hours.
-- uses: flagged_pings
WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY driver_id ORDER BY epoch_us(event_ts)
                             RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS recent
    FROM (SELECT DISTINCT driver_id, event_ts FROM flagged_pings WHERE is_violation)
    WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT driver_id, min(event_ts) FILTER (recent >= 10) AS first_reached, max(recent) AS peak_load,
       first(event_ts ORDER BY recent DESC, event_ts) AS peak_at, count(*) AS violations
FROM loads
GROUP BY driver_id
HAVING max(recent) >= 10
