-- Stops named after the earliest one that they reach in steps of at most 100 m.
-- uses: idle_stops
WITH RECURSIVE stops AS (
    SELECT *, row_number() OVER (ORDER BY start_ts, vin) AS stop FROM idle_stops
), links AS (
    SELECT a.stop, b.stop AS other
    FROM stops a
    JOIN stops b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE 12742 * asin(least(1, sqrt(
              pow(sin(radians(b.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 0.1
), reach AS (
    SELECT stop, stop AS origin FROM links GROUP BY stop HAVING min(other) = stop
    UNION
    SELECT other, origin FROM reach JOIN links USING (stop)
), members AS (
    SELECT stop, min(origin) AS place FROM reach GROUP BY stop
)
SELECT s.vin, s.start_ts, founder.vin AS place_vin, founder.start_ts AS place_ts,
       count(*) OVER (PARTITION BY place) AS place_stops,
       count(DISTINCT s.vin) OVER (PARTITION BY place) AS place_vehicles
FROM stops s
JOIN members m ON m.stop = s.stop
JOIN stops founder ON founder.stop = place
