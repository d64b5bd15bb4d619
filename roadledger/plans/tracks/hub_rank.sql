-- PageRank by 200 steps of the walk, after which the error is below 0.85^200.
-- uses: origin_destination_flows
WITH RECURSIVE lanes AS (
    SELECT [from_lat, from_lon] AS source, [to_lat, to_lon] AS target, trips FROM origin_destination_flows
), cells AS (
    SELECT cell, CAST(sum(arriving) AS BIGINT) AS arrivals, CAST(sum(leaving) AS BIGINT) AS departures,
           1 / count(*) OVER () AS uniform
    FROM (SELECT target AS cell, trips AS arriving, 0 AS leaving FROM lanes
          UNION ALL SELECT source, 0, trips FROM lanes)
    GROUP BY cell
), walk AS (
    SELECT 0 AS step, cell, departures, uniform AS score FROM cells
    UNION ALL
    SELECT w.step + 1, cell, w.departures,
           0.85 * coalesce(inflow, 0) + uniform * (0.15 + 0.85 * sum(if(w.departures = 0, w.score, 0)) OVER ())
    FROM walk w
    JOIN cells USING (cell)
    LEFT JOIN (SELECT target AS cell, sum(score * trips / departures) AS inflow
               FROM walk JOIN lanes ON cell = source GROUP BY target) USING (cell)
    WHERE w.step < 200
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, score, arrivals, cells.departures
FROM walk JOIN cells USING (cell)
WHERE step = 200
