-- Each lake date before and after loading those that have no raw observations.
-- uses: observations, lake_file_discovery, observation_rows, document_rows
WITH dates AS (
    SELECT
        write_date,
        count(*) AS files_found,
        (SELECT count(*) FROM observations WHERE dt_utc::DATE = write_date) AS rows_before
    FROM lake_file_discovery
    WHERE write_date IS NOT NULL
    GROUP BY write_date
),
unloaded AS (
    SELECT file_path, write_date
    FROM lake_file_discovery
    JOIN dates USING (write_date)
    WHERE rows_before = 0
),
added AS (
    SELECT
        write_date,
        count(*) FILTER (endpoint = 'current') AS current_rows,
        count(*) FILTER (endpoint = 'forecast') AS forecast_rows
    FROM document_rows
    JOIN unloaded USING (file_path)
    GROUP BY ALL
),
city_days AS (
    SELECT DISTINCT
        city_name, country, lat::VARCHAR::DECIMAL(18, 4), lon::VARCHAR::DECIMAL(18, 4),
        make_timestamp(dt * 1000000)::DATE AS weather_date
    FROM (
        SELECT * FROM observations
        UNION ALL BY NAME
        SELECT * FROM observation_rows SEMI JOIN unloaded USING (file_path)
    )
)
SELECT
    dates.*,
    rows_before = 0 AS repaired,
    coalesce(current_rows, 0) AS current_rows_added,
    coalesce(forecast_rows, 0) AS forecast_rows_added,
    (SELECT count(*) FROM city_days WHERE weather_date = write_date) AS daily_rows_after
FROM dates
LEFT JOIN added USING (write_date)
