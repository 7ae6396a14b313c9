-- The discovered files that can't be loaded.
-- uses: checked_documents, lake_file_discovery
SELECT file_path, endpoint, reason
FROM checked_documents
SEMI JOIN lake_file_discovery USING (file_path)
WHERE reason IS NOT NULL
