-- Data quality per vehicle.
-- uses: placed_pings
WITH timed AS (
    SELECT *, ping_id IN (SELECT ping_id FROM placed_pings) AS is_placed,
           (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS delay,
           max(event_ts) OVER (PARTITION BY vehicle_id ORDER BY epoch_us(received_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM gps_pings
)
SELECT vehicle_id AS vin, count(*) AS pings, count(*) FILTER (NOT is_placed) AS bad_positions,
       count(*) - count(event_ts) AS missing_times, count(event_ts) - count(DISTINCT event_ts) AS repeats,
       count(*) FILTER (delay > 900) AS late_pings, count(*) FILTER (delay < 0) AS early_pings,
       count(*) FILTER (newest_before > event_ts) AS out_of_order, median(delay) AS median_delay
FROM timed
GROUP BY vehicle_id
