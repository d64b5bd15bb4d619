-- Each ping judged by both safety rules.
-- uses: zone_tags
SELECT *, speed_kmph > 110 AS is_overspeeding, is_overspeeding OR is_restricted_zone AS is_violation
FROM gps_pings JOIN zone_tags USING (ping_id)
