-- The typed event table.
-- uses: received_events
SELECT * EXCLUDE (received_at) FROM received_events
