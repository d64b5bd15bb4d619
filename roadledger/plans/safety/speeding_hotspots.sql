-- The hundred map cells with the most speeding vehicles.
-- uses: placed_pings
WITH cells AS (
    SELECT CAST(floor(latitude * 100) AS INT) AS cell_lat, CAST(floor(longitude * 100) AS INT) AS cell_lon,
           count(DISTINCT vehicle_id) FILTER (speed_kmph > 110) AS speeding_vehicles,
           count(*) FILTER (speed_kmph > 110) AS overspeed_pings, count(*) AS pings
    FROM placed_pings
    WHERE speed_kmph BETWEEN 0 AND 250
    GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY speeding_vehicles DESC, overspeed_pings DESC, cell_lat, cell_lon) AS INT)
           AS hotspot_rank, *
FROM cells
WHERE overspeed_pings > 0
QUALIFY hotspot_rank <= 100
