-- The feed history with its bounds as timestamps too.
-- uses: feed_history
SELECT *, to_timestamp(start_timestamp) AS valid_from, to_timestamp(end_timestamp) AS valid_to
FROM feed_history
