-- The raw observations of the discovered files.
-- uses: observation_rows, lake_file_discovery
SELECT * EXCLUDE (file_path)
FROM observation_rows
SEMI JOIN lake_file_discovery USING (file_path)
