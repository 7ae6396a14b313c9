-- What loading the default clock's date adds to each raw table.
-- uses: checked_documents, document_rows
WITH found AS (
    SELECT file_path, endpoint, reason
    FROM checked_documents
    WHERE contains(file_path, 'year=2025/month=07/day=03')
    QUALIFY row_number() OVER (PARTITION BY endpoint, file_name ORDER BY precedence, file_path) = 1
),
raw_tables AS (
    SELECT 'current' AS endpoint, count(*) AS rows_before FROM current_weather
    UNION ALL
    SELECT 'forecast', count(*) FROM forecast_weather
)
SELECT
    endpoint,
    count(DISTINCT file_path) AS files_found,
    count(reason) AS files_skipped,
    count(dt) AS rows_loaded,
    count(DISTINCT dt_utc::DATE) AS dates_touched,
    rows_before + count(dt) AS table_rows
FROM raw_tables
LEFT JOIN found USING (endpoint)
LEFT JOIN document_rows USING (endpoint, file_path)
GROUP BY endpoint, rows_before
