-- Vehicles per zone in the three half-hour windows that hold each timely event.
-- uses: zoned_events
SELECT to_timestamp((floor(epoch(event_ts) / 600) - steps_back) * 600) AS window_start, zone_order, zone_name,
       count(DISTINCT vehicle_id) AS vehicles, count(*) AS event_count
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM zoned_events)
WHERE is_timely AND is_restricted_zone AND vehicle_id IS NOT NULL
GROUP BY ALL
