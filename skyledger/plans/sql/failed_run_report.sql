-- Per scheduled run and endpoint, the registered cities without a good response, and their last.
-- uses: responses, city_verdicts
WITH expected AS (
    SELECT *, unnest((SELECT list(name) FROM city_registry)) AS city
    FROM (
        SELECT DISTINCT run_started_at, unnest(['current', 'forecast']) AS endpoint
        FROM responses
        WHERE run_kind = 'scheduled'
    )
)
SELECT
    run_started_at,
    endpoint,
    city,
    count(response_id) AS attempts,
    coalesce(last(verdict ORDER BY fetched_at, response_id), 'not_requested') AS verdict,
    last(http_status ORDER BY fetched_at, response_id) AS http_status,
    max(fetched_at) AS last_attempt_at
FROM expected
LEFT JOIN (FROM city_verdicts WHERE run_kind = 'scheduled') AS tried
    USING (run_started_at, endpoint, city)
GROUP BY run_started_at, endpoint, city
HAVING count(tried.storage_key) = 0
