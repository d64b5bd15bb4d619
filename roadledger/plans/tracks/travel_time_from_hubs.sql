-- Shortest times from the ten busiest cells, relaxed until nothing improves.
-- uses: origin_destination_flows
WITH RECURSIVE lanes AS (
    SELECT [from_lat, from_lon] AS source, [to_lat, to_lon] AS target, trips, median_seconds
    FROM origin_destination_flows
), hubs AS (
    SELECT source AS cell FROM lanes GROUP BY source ORDER BY sum(trips) DESC, source LIMIT 10
), best(cell, travel_seconds) USING KEY (cell) AS (
    SELECT cell, 0e0 FROM hubs
    UNION ALL
    SELECT target, min(b.travel_seconds + median_seconds)
    FROM best b
    JOIN lanes ON b.cell = source
    LEFT JOIN recurring.best known ON known.cell = target
    WHERE b.travel_seconds + median_seconds < coalesce(known.travel_seconds, 'infinity')
    GROUP BY target
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, travel_seconds, cell IN (FROM hubs) AS is_hub FROM best
