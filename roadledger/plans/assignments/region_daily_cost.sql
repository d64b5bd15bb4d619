-- The seconds that each version shares with each day, priced and added up per region.
-- uses: feed_history, quarter_days
SELECT region, day AS cost_date, count(DISTINCT vin) AS vehicles,
       count(*) FILTER (start_timestamp >= midnight) AS new_assignments,
       sum(coalesce(daily_rate, 0)
           * (least(end_timestamp, midnight + 86400) - greatest(start_timestamp, midnight)) / 86400) AS driver_cost
FROM feed_history
JOIN quarter_days ON start_timestamp < midnight + 86400 AND (end_timestamp IS NULL OR end_timestamp > midnight)
GROUP BY ALL
