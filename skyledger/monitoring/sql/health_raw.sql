-- Rows and cities of both raw tables, per checked date.
-- uses: recent_dates, layer_rows
SELECT
    day AS check_date,
    count(*) FILTER (layer = 'raw_current') AS current_rows,
    count(DISTINCT city_name) FILTER (layer = 'raw_current') AS current_cities,
    count(*) FILTER (layer = 'raw_forecast') AS forecast_rows,
    count(DISTINCT city_name) FILTER (layer = 'raw_forecast') AS forecast_cities,
    CASE
        WHEN current_rows = 0 OR forecast_rows = 0 THEN 'FAIL'
        WHEN current_cities < (SELECT count(*) FROM city_registry) THEN 'WARN'
        ELSE 'OK'
    END AS status
FROM recent_dates
LEFT JOIN layer_rows USING (day)
WHERE is_checked
GROUP BY day
