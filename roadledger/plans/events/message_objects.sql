-- Each message with its payload as a JSON object, or null if it is none.
WITH parsed AS (SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS value FROM topic_messages)
SELECT message_id, topic, received_at, if(json_type(value) = 'OBJECT', value, NULL) AS event
FROM parsed
