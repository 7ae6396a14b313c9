-- One row per city and observation time, after merging the lake into the raw observations.
-- uses: latest_readings, observation_rows, lake_file_discovery
SELECT
    city_name, dt, ingested_at, "temp", humidity, weather_main,
    CASE
        WHEN file_path IS NULL THEN 'kept'
        WHEN bool_or(file_path IS NULL) OVER (PARTITION BY city_name, dt) THEN 'updated'
        ELSE 'inserted'
    END AS "action"
FROM (
    SELECT * FROM latest_readings
    UNION ALL BY NAME
    SELECT * FROM observation_rows SEMI JOIN lake_file_discovery USING (file_path)
)
QUALIFY row_number() OVER (
    PARTITION BY city_name, dt ORDER BY ingested_at DESC, file_path NULLS FIRST
) = 1
