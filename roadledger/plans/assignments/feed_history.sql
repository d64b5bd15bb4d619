-- The feed's versions, each cut off at the next start.
-- uses: feed_versions
SELECT vin, driver_id, start_timestamp, least(stated_end, next_start) AS end_timestamp, daily_rate, region,
       if(end_timestamp IS NULL, 'IN-TRANSIT', 'ARCHIVED') AS status
FROM feed_versions
