-- Files and missing cities under the local lake's main root, per checked date.
-- uses: listed_documents, expected_cities, recent_dates
WITH files AS (
    SELECT endpoint, write_date AS day, city_slug
    FROM listed_documents
    WHERE backend = 'local'
        AND starts_with(path, 'raw/owm/')
        AND contains(path, strftime(write_date, '/year=%Y/month=%m/day=%d/'))
),
findings AS (
    SELECT day, endpoint, true AS is_file FROM files
    UNION ALL
    SELECT day, endpoint, false
    FROM (SELECT *, unnest(['current', 'forecast']) AS endpoint FROM expected_cities)
    ANTI JOIN files USING (endpoint, day, city_slug)
)
SELECT
    day AS check_date,
    count(*) FILTER (is_file AND endpoint = 'current') AS current_files,
    count(*) FILTER (is_file AND endpoint = 'forecast') AS forecast_files,
    count(*) FILTER (NOT is_file AND endpoint = 'current') AS missing_current,
    count(*) FILTER (NOT is_file AND endpoint = 'forecast') AS missing_forecast,
    current_files > 0 AND forecast_files > 0 AS has_both,
    CASE
        WHEN current_files = 0 AND forecast_files = 0 THEN 'FAIL'
        WHEN missing_current > 0 OR missing_forecast > 0 THEN 'WARN'
        ELSE 'OK'
    END AS status
FROM recent_dates
LEFT JOIN findings USING (day)
WHERE is_checked
GROUP BY day
