-- Whether each run counts as failed by the rule for its kind.
-- uses: responses, city_verdicts, run_summary
SELECT
    'scheduled' AS run_kind,
    run_started_at,
    (SELECT count(*) FROM city_registry) AS cities,
    (SELECT count(*) FROM city_registry) - count(city) AS failed_cities,
    (SELECT count(*) FROM city_registry) > count(city) AS run_failed
FROM (SELECT DISTINCT run_started_at FROM responses WHERE run_kind = 'scheduled')
LEFT JOIN (
    SELECT run_started_at, city
    FROM city_verdicts
    WHERE run_kind = 'scheduled' AND verdict = 'ok'
    GROUP BY ALL
    HAVING count(DISTINCT endpoint) = 2
) USING (run_started_at)
GROUP BY run_started_at
UNION ALL
SELECT 'manual', run_started_at, total_cities, failed, run_failed FROM run_summary
