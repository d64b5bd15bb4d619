-- The fact rows of the GPS topic, without their ingestion time and without copies.
-- uses: live_violations
SELECT DISTINCT * FROM live_violations
