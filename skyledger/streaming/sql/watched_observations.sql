-- The raw observations of every loadable file under the main root.
-- uses: observation_rows
SELECT * FROM observation_rows WHERE starts_with(file_path, 'raw/owm/')
