-- The first two rows and the row count of a full load, per endpoint.
-- uses: document_rows, lake_documents, lake_file_discovery
SELECT
    endpoint,
    row_number() OVER (PARTITION BY endpoint ORDER BY precedence, file_path, place) AS "position",
    count(*) OVER (PARTITION BY endpoint) AS total_rows,
    file_path, city_name, dt, "temp", ingested_at
FROM document_rows
JOIN lake_documents USING (endpoint, file_path)
SEMI JOIN lake_file_discovery USING (file_path)
QUALIFY "position" <= 2
