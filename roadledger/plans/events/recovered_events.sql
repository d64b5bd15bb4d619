-- The events in which a lenient reading fills a column that decoding left null.
-- uses: message_objects, received_events
WITH lenient AS (
    SELECT message_id, coalesce(event ->> 'vehicle_id', event ->> 'vin', message_key) AS any_vehicle,
           TRY_CAST(coalesce(event ->> 'latitude', event ->> 'lat') AS DOUBLE) AS any_latitude,
           TRY_CAST(coalesce(event ->> 'longitude', event ->> 'long') AS DOUBLE) AS any_longitude,
           TRY_CAST(coalesce(event ->> 'speed_kmph', event ->> 'speed') AS DOUBLE) AS any_speed,
           coalesce(event ->> 'timestamp', event ->> 'event_timestamp') AS time_text,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(time_text || if(regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
           END AS any_time
    FROM message_objects JOIN topic_messages USING (message_id)
    WHERE event IS NOT NULL
)
SELECT message_id, topic, event_type, coalesce(e.vehicle_id, any_vehicle) AS vehicle_id, driver_id,
       coalesce(e.latitude, any_latitude) AS latitude, coalesce(e.longitude, any_longitude) AS longitude,
       coalesce(e.speed_kmph, any_speed) AS speed_kmph, coalesce(e.event_ts, any_time) AS event_ts,
       concat_ws(
           ',',
           if(e.vehicle_id IS NULL AND any_vehicle IS NOT NULL, 'vehicle_id', NULL),
           if(e.latitude IS NULL AND any_latitude IS NOT NULL, 'latitude', NULL),
           if(e.longitude IS NULL AND any_longitude IS NOT NULL, 'longitude', NULL),
           if(e.speed_kmph IS NULL AND any_speed IS NOT NULL, 'speed_kmph', NULL),
           if(e.event_ts IS NULL AND any_time IS NOT NULL, 'event_ts', NULL)
       ) AS recovered
FROM received_events e JOIN lenient USING (message_id)
WHERE recovered <> ''
