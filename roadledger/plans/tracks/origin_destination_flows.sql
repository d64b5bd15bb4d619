-- Trips per ordered pair of different map cells.
-- uses: trip_segments
SELECT CAST(floor(start_lat * 100) AS INT) AS from_lat, CAST(floor(start_lon * 100) AS INT) AS from_lon,
       CAST(floor(end_lat * 100) AS INT) AS to_lat, CAST(floor(end_lon * 100) AS INT) AS to_lon,
       count(*) AS trips, count(DISTINCT vin) AS vehicles,
       median((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS median_seconds, avg(distance_km) AS mean_km
FROM trip_segments
WHERE from_lat <> to_lat OR from_lon <> to_lon
GROUP BY ALL
