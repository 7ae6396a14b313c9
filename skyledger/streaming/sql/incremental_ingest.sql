-- The rows of every loadable file under the main root, per city and date.
-- uses: document_rows
SELECT
    endpoint,
    city_name,
    dt_utc::DATE AS dt_date,
    count(*) AS row_count,
    min("temp") AS min_temp,
    max("temp") AS max_temp,
    max(ingested_at) AS last_ingested_at
FROM document_rows
WHERE starts_with(file_path, 'raw/owm/')
GROUP BY ALL
