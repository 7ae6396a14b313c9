-- Per scheduled run and endpoint, the registered cities without a good response.
-- uses: responses, city_verdicts
WITH steps AS (
    SELECT DISTINCT run_started_at, unnest(['current', 'forecast']) AS endpoint
    FROM responses
    WHERE run_kind = 'scheduled'
),
expected AS (
    SELECT *, unnest((SELECT list(name) FROM city_registry)) AS city FROM steps
),
missing AS (
    SELECT * FROM expected
    EXCEPT
    SELECT run_started_at, endpoint, city
    FROM city_verdicts
    WHERE run_kind = 'scheduled' AND verdict = 'ok'
),
counted AS (
    SELECT
        run_started_at,
        endpoint,
        (SELECT count(*) FROM city_registry) - count(city) AS succeeded,
        count(city) AS missing_count,
        coalesce(string_agg(city, ', ' ORDER BY city), '-') AS missing_cities,
        count(city) > 0 AS endpoint_failed
    FROM steps
    LEFT JOIN missing USING (run_started_at, endpoint)
    GROUP BY run_started_at, endpoint
)
SELECT
    *,
    NOT bool_or(endpoint_failed) OVER run AS gate_passed,
    endpoint IS NOT DISTINCT FROM min(endpoint) FILTER (endpoint_failed) OVER run AS reported
FROM counted
WINDOW run AS (PARTITION BY run_started_at)
