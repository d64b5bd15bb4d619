-- Pairs of moving vehicles that are within 200 m of each other in five or more minutes of a day.
-- uses: placed_pings
WITH positions AS (
    SELECT vehicle_id AS vin, to_timestamp(floor(epoch(event_ts) / 60) * 60) AS minute_ts, latitude, longitude
    FROM placed_pings
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL AND speed_kmph BETWEEN 20 AND 250
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, minute_ts ORDER BY event_ts, ping_id) = 1
)
SELECT a.vin AS vin_a, b.vin AS vin_b, CAST(a.minute_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS minutes_together, min(a.minute_ts) AS first_minute, max(a.minute_ts) AS last_minute
FROM positions a
JOIN positions b ON a.minute_ts = b.minute_ts AND a.vin < b.vin
WHERE 12742 * asin(least(1, sqrt(
          pow(sin(radians(b.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 0.2
GROUP BY ALL
HAVING count(*) >= 5
