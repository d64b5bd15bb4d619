-- What a consumer decodes from the records that the pings are published as.
SELECT ping_id, vehicle_id AS message_key, vehicle_id AS vin, driver_id,
       TRY_CAST(round(speed_kmph) AS INT) AS speed,
       CAST(TRY_CAST(CAST(latitude AS VARCHAR) AS DECIMAL(18, 6)) AS DOUBLE) AS lat,
       CAST(TRY_CAST(CAST(longitude AS VARCHAR) AS DECIMAL(18, 6)) AS DOUBLE) AS long,
       strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_timestamp
FROM gps_pings
WHERE vehicle_id IS NOT NULL
