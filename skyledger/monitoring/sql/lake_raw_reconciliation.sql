-- The local current-weather files against the loaded rows, per recent date and slug.
-- uses: recent_dates, listed_documents, observations
SELECT
    day AS fetch_date,
    city_slug,
    count(DISTINCT file_name) AS file_count,
    count(DISTINCT ingested_at) AS fetch_count,
    count(ingested_at) AS raw_rows,
    CASE
        WHEN fetch_count < file_count THEN 'not_loaded'
        WHEN fetch_count > file_count THEN 'files_missing'
        WHEN raw_rows > fetch_count THEN 'reloaded'
        ELSE 'match'
    END AS verdict
FROM (
    SELECT write_date AS day, city_slug, string_split(path, '/')[-1] AS file_name
    FROM listed_documents
    WHERE backend = 'local' AND endpoint = 'current' AND city_slug IS NOT NULL
    UNION ALL BY NAME
    SELECT
        ingested_at::DATE AS day,
        replace(lower(coalesce(pipeline_city_query, city_name)), ' ', '_') AS city_slug,
        ingested_at
    FROM observations
)
SEMI JOIN recent_dates USING (day)
GROUP BY day, city_slug
