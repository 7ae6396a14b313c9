-- The documents whose copies differ in content.
-- uses: lake_documents, lake_file_discovery
SELECT endpoint, file_name, file_path AS loaded_path, copies, versions
FROM lake_file_discovery
JOIN (
    SELECT endpoint, file_name, count(DISTINCT content) AS versions FROM lake_documents GROUP BY ALL
) USING (endpoint, file_name)
WHERE versions > 1
