-- The counts and failed cities of each hand-started run.
-- uses: responses, manual_extract
SELECT
    run_started_at,
    strftime(run_started_at, 'weather_run_%Y%m%dT%H%M%SZ') AS run_id,
    completed_at,
    count(*) AS total_cities,
    count(*) FILTER (status = 'success') AS succeeded,
    count(*) FILTER (status = 'error') AS failed,
    coalesce(string_agg(city, ', ' ORDER BY city) FILTER (status = 'error'), '-') AS failed_cities,
    bool_and(status = 'error') AS run_failed
FROM manual_extract
JOIN (
    SELECT run_started_at, max(fetched_at) AS completed_at
    FROM responses
    WHERE run_kind = 'manual'
    GROUP BY ALL
) USING (run_started_at)
GROUP BY ALL
