-- Each zone compared with all the valid ones before it.
WITH zones AS (
    SELECT row_number() OVER (ORDER BY zone_order) - 1 AS file_position, * EXCLUDE (zone_order),
           coalesce(min_lat <= max_lat AND min_long <= max_long AND NOT isnan(max_lat + max_long), false) AS is_valid
    FROM restricted_zones
)
SELECT z.*, count(e.file_position) AS earlier_overlaps,
       coalesce(bool_or(e.min_lat <= z.min_lat AND z.max_lat <= e.max_lat
                        AND e.min_long <= z.min_long AND z.max_long <= e.max_long), false) AS is_shadowed
FROM zones z
LEFT JOIN zones e
  ON z.is_valid AND e.is_valid AND e.file_position < z.file_position
 AND e.min_lat <= z.max_lat AND z.min_lat <= e.max_lat AND e.min_long <= z.max_long AND z.min_long <= e.max_long
GROUP BY ALL
