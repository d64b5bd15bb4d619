-- Runs of still points that last at least five minutes.
-- uses: linked_points
WITH marked AS (
    SELECT *, coalesce(speed_kmph >= 0 AND speed_kmph < 3, false) AS still FROM linked_points
), numbered AS (
    SELECT *, count(*) FILTER (NOT still OR step_seconds > 600) OVER (PARTITION BY vin ORDER BY event_ts) AS run
    FROM marked
)
SELECT vin, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       arg_min(latitude, event_ts) AS latitude, arg_min(longitude, event_ts) AS longitude, count(*) AS points
FROM numbered
WHERE still
GROUP BY vin, run
HAVING epoch_us(end_ts) - epoch_us(start_ts) >= 300e6
