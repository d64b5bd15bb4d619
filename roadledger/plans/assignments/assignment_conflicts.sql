-- Vehicle-days with several different claims.
-- uses: assignment_claims
WITH ranked AS (
    SELECT vin, start_date, count(*) AS claims,
           list({'driver': driver_id, 'rate': daily_rate}
                ORDER BY daily_rate DESC NULLS LAST, driver_id NULLS LAST) AS best
    FROM (SELECT DISTINCT vin, start_date, driver_id, daily_rate FROM assignment_claims)
    WHERE vin IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT vin, start_date AS assignment_date, claims,
       best[1].driver AS winner_driver, best[1].rate AS winner_rate,
       best[2].driver AS runner_up_driver, best[2].rate AS runner_up_rate,
       best[1].rate IS NOT DISTINCT FROM best[2].rate AS is_tie
FROM ranked
WHERE claims > 1
