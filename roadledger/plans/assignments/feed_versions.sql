-- The feed's winning row per vehicle and start, with its stated end and the next start.
WITH merged AS (
    SELECT vin, start_timestamp, driver_id, daily_rate, region, max(end_timestamp) AS stated_end
    FROM assignment_feed
    WHERE vin IS NOT NULL AND start_timestamp IS NOT NULL
    GROUP BY ALL
), winners AS (
    SELECT *
    FROM merged
    WHERE stated_end IS NULL OR stated_end > start_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY vin, start_timestamp
        ORDER BY daily_rate DESC NULLS LAST, driver_id NULLS LAST, region NULLS LAST) = 1
)
SELECT *, lead(start_timestamp) OVER (PARTITION BY vin ORDER BY start_timestamp) AS next_start
FROM winners
