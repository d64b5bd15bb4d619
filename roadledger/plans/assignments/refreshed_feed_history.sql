-- The feed history, marking the vehicles that the latest day's files name.
-- uses: feed_history
SELECT *, EXISTS (
           FROM assignment_feed f WHERE f.vin = h.vin AND f.dt = (SELECT max(dt) FROM assignment_feed)
       ) AS rebuilt
FROM feed_history h
