-- Points that fall on a whole minute, and the whole minutes strictly inside short steps.
-- uses: linked_points
WITH ticks AS (
    SELECT *, unnest(generate_series(epoch_us(from_ts) // 60000000, epoch_us(event_ts) // 60000000)) * 60000000
               AS tick
    FROM linked_points
    WHERE step_seconds <= 600
), shares AS (
    SELECT *, (tick - epoch_us(from_ts)) / (epoch_us(event_ts) - epoch_us(from_ts)) AS share FROM ticks
)
SELECT vin, event_ts AS minute_ts, latitude, longitude, false AS is_interpolated
FROM linked_points
WHERE epoch_us(event_ts) % 60000000 = 0
UNION ALL
SELECT vin, to_timestamp(tick // 1000000), from_lat + share * (latitude - from_lat),
       from_lon + share * (longitude - from_lon), true
FROM shares
WHERE share > 0 AND share < 1
