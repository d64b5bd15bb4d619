-- Driver-days with five or more minutes of movement in several vehicles.
WITH shared AS (
    SELECT driver_id, to_timestamp(floor(epoch(event_ts) / 60) * 60) AS minute_ts
    FROM gps_pings
    WHERE driver_id IS NOT NULL AND event_ts IS NOT NULL AND speed_kmph BETWEEN 3 AND 250
    GROUP BY driver_id, minute_ts
    HAVING count(DISTINCT vehicle_id) > 1
)
SELECT driver_id, CAST(minute_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS shared_minutes,
       min(minute_ts) AS first_minute, max(minute_ts) AS last_minute
FROM shared
GROUP BY ALL
HAVING count(*) >= 5
