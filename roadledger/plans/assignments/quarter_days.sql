-- The days of the default reporting period, with their midnights in epoch seconds.
SELECT CAST(moment AS DATE) AS day, CAST(epoch(moment) AS BIGINT) AS midnight
FROM generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS days(moment)
