-- The raw forecasts of the discovered files.
-- uses: forecast_rows, lake_file_discovery
SELECT * EXCLUDE (file_path, place)
FROM forecast_rows
SEMI JOIN lake_file_discovery USING (file_path)
