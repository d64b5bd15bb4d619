-- The telemetry topic decoded. A number of the wrong JSON type is null.
-- uses: message_objects
SELECT message_id, received_at, event ->> 'vin' AS vin, event ->> 'driver_id' AS driver_id,
       if(json_type(event, 'speed') LIKE '%BIGINT', TRY_CAST(event ->> 'speed' AS INT), NULL) AS speed,
       if(json_type(event, 'lat') <> 'VARCHAR', TRY_CAST(event ->> 'lat' AS DOUBLE), NULL) AS lat,
       if(json_type(event, 'long') <> 'VARCHAR', TRY_CAST(event ->> 'long' AS DOUBLE), NULL) AS long,
       event ->> 'event_timestamp' AS event_timestamp
FROM message_objects
WHERE topic = 'telemetry'
