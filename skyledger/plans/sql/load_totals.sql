-- The files and rows of a full load, per endpoint and write date.
-- uses: lake_file_discovery, load_quarantine, document_rows
SELECT
    endpoint,
    write_date,
    count(DISTINCT file_path) AS files_found,
    count(reason) AS files_skipped,
    count(dt) AS rows_loaded
FROM lake_file_discovery
LEFT JOIN load_quarantine USING (file_path, endpoint)
LEFT JOIN document_rows USING (file_path, endpoint)
GROUP BY ALL
