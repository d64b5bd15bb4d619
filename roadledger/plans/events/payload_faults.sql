-- Messages and senders per topic, field and fault.
-- uses: message_objects, received_events
WITH decoded AS (
    SELECT * FROM received_events JOIN (SELECT message_id, event FROM message_objects) USING (message_id)
), declared AS (
    SELECT message_id, event, unnest(if(
               topic = 'gps',
               ['vehicle_id', 'driver_id', 'latitude', 'longitude', 'speed_kmph', 'timestamp', 'event_type'],
               ['vin', 'driver_id', 'lat', 'long', 'speed', 'event_timestamp', NULL]
           )) AS field,
           unnest([
               vehicle_id IS NULL, driver_id IS NULL, latitude IS NULL, longitude IS NULL, speed_kmph IS NULL,
               event_ts IS NULL, event_type IS NULL
           ]) AS is_lost
    FROM decoded
    WHERE event IS NOT NULL
), present AS (
    SELECT DISTINCT message_id, unnest(json_keys(event)) AS field FROM decoded
), faults AS (
    SELECT message_id, field,
           CASE WHEN json_type(event, field) IS NULL THEN 'missing'
                WHEN json_type(event, field) = 'NULL' THEN 'null'
                ELSE 'unreadable' END AS fault
    FROM declared
    WHERE is_lost AND field IS NOT NULL
    UNION ALL
    SELECT message_id, field, 'undeclared' FROM present ANTI JOIN declared USING (message_id, field)
    UNION ALL
    SELECT message_id, NULL, 'broken' FROM decoded WHERE event IS NULL
)
SELECT topic, field, fault, count(*) AS messages, count(DISTINCT message_key) AS senders,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM faults JOIN topic_messages USING (message_id)
GROUP BY topic, field, fault
