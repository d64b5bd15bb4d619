-- The six fields of every telemetry message.
-- uses: telemetry_messages
SELECT * EXCLUDE (message_id, received_at) FROM telemetry_messages
