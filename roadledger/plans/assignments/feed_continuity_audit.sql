-- Versions whose stated end is not the next start.
-- uses: feed_versions
SELECT vin, start_timestamp, driver_id, stated_end, next_start,
       CASE WHEN stated_end < next_start THEN 'gap'
            WHEN stated_end > next_start THEN 'overlap'
            WHEN stated_end IS NULL THEN 'never_closed'
            ELSE 'no_successor' END AS fault
FROM feed_versions
WHERE stated_end IS DISTINCT FROM next_start
