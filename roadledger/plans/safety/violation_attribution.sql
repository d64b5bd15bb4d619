-- Each violation with the version of the feed history that covers it.
-- uses: flagged_pings, timed_feed_history
SELECT ping_id, vehicle_id AS vin, event_ts, p.driver_id AS reported_driver, h.driver_id AS assigned_driver,
       region,
       CASE WHEN h.driver_id IS NULL THEN 'unassigned'
            WHEN p.driver_id IS NULL THEN 'unreported'
            WHEN p.driver_id = h.driver_id THEN 'match'
            ELSE 'mismatch' END AS outcome
FROM flagged_pings p
LEFT JOIN timed_feed_history h
  ON vehicle_id = h.vin AND valid_from <= event_ts AND event_ts < coalesce(valid_to, 'infinity')
WHERE is_violation
