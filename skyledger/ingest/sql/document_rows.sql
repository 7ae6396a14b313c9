-- The columns that the rows of both endpoints share, with each row's file and place in it.
-- uses: observation_rows, forecast_rows
SELECT 'current' AS endpoint, file_path, 1 AS place, city_name, dt, dt_utc, "temp", ingested_at
FROM observation_rows
UNION ALL
SELECT 'forecast', file_path, place, city_name, dt, dt_utc, "temp", ingested_at
FROM forecast_rows
