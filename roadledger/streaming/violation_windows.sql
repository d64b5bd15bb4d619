-- Timely events per driver and quarter hour.
-- uses: zoned_events
SELECT to_timestamp(floor(epoch(event_ts) / 900) * 900) AS window_start, driver_id, count(*) AS event_count,
       count(*) FILTER (is_overspeeding) AS overspeed_events, count(*) FILTER (is_restricted_zone) AS zone_events,
       count(*) FILTER (is_violation) AS violations
FROM zoned_events
WHERE is_timely
GROUP BY ALL
HAVING violations > 0
