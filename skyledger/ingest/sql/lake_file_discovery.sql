-- Of the documents with one name and endpoint, that under the first root.
-- uses: lake_documents
SELECT
    file_path, endpoint, root, file_name, write_date,
    count(*) OVER (PARTITION BY endpoint, file_name) AS copies
FROM lake_documents
QUALIFY row_number() OVER (PARTITION BY endpoint, file_name ORDER BY precedence, file_path) = 1
