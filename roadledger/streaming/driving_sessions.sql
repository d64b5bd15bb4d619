-- Timely telemetry cut at silences of more than ten minutes.
-- uses: received_events
WITH gaps AS (
    SELECT vehicle_id AS vin, event_ts, speed_kmph,
           epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS gap
    FROM received_events
    WHERE topic = 'telemetry' AND vehicle_id IS NOT NULL AND abs(epoch_us(event_ts) - epoch_us(received_at)) <= 900e6
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600e6) OVER (PARTITION BY vin ORDER BY event_ts) AS run FROM gaps
)
SELECT vin, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       CAST(max(speed_kmph) AS INT) AS max_speed,
       coalesce(first(speed_kmph ORDER BY event_ts DESC, speed_kmph DESC NULLS LAST) > 20, false) AS ended_moving
FROM numbered
GROUP BY vin, run
