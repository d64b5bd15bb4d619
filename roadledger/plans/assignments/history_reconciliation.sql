-- Each vehicle's days, counted by how the file's and the feed's version compare at noon.
-- uses: daily_roster, feed_history, quarter_days
WITH noons AS (
    SELECT vin, day, driver_id, daily_rate
    FROM feed_history
    JOIN quarter_days
      ON start_timestamp <= midnight + 43200 AND (end_timestamp IS NULL OR end_timestamp > midnight + 43200)
), compared AS (
    SELECT coalesce(r.vin, n.vin) AS vin,
           CASE WHEN n.vin IS NULL THEN 'file'
                WHEN r.vin IS NULL THEN 'feed'
                WHEN r.driver_id IS DISTINCT FROM n.driver_id THEN 'driver'
                WHEN r.daily_rate IS DISTINCT FROM n.daily_rate THEN 'rate'
                ELSE 'agreed' END AS outcome
    FROM daily_roster r
    FULL JOIN noons n ON r.vin = n.vin AND r.roster_date = n.day
)
SELECT vin, count(*) FILTER (outcome = 'agreed') AS agreed_days,
       count(*) FILTER (outcome = 'driver') AS driver_diff_days,
       count(*) FILTER (outcome = 'rate') AS rate_diff_days,
       count(*) FILTER (outcome = 'file') AS file_only_days,
       count(*) FILTER (outcome = 'feed') AS feed_only_days
FROM compared
GROUP BY vin
