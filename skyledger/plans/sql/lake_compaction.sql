-- The size and digest of every discovered document.
-- uses: lake_file_discovery
SELECT
    file_path AS source_path,
    'raw/owm' || file_path[length(root) + 1:] AS storage_key,
    endpoint,
    write_date,
    strlen(content) AS content_bytes,
    sha256(content) AS content_sha256
FROM lake_file_discovery
JOIN lake_files USING (file_path)
