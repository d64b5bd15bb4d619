-- Both topics under common names, with their arrival times.
-- uses: message_objects, telemetry_messages
WITH named AS (
    SELECT message_id, topic, received_at, event ->> 'event_type' AS event_type,
           event ->> 'vehicle_id' AS vehicle_id, event ->> 'driver_id' AS driver_id,
           if(json_type(event, 'latitude') <> 'VARCHAR', TRY_CAST(event ->> 'latitude' AS DOUBLE), NULL)
               AS latitude,
           if(json_type(event, 'longitude') <> 'VARCHAR', TRY_CAST(event ->> 'longitude' AS DOUBLE), NULL)
               AS longitude,
           if(json_type(event, 'speed_kmph') <> 'VARCHAR', TRY_CAST(event ->> 'speed_kmph' AS DOUBLE), NULL)
               AS speed_kmph,
           event ->> 'timestamp' AS time_text
    FROM message_objects
    WHERE topic = 'gps'
    UNION ALL
    SELECT message_id, 'telemetry', received_at, NULL, vin, driver_id, lat, long, speed, event_timestamp
    FROM telemetry_messages
)
SELECT * EXCLUDE (time_text),
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(time_text || if(regexp_matches(time_text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
       END AS event_ts
FROM named
