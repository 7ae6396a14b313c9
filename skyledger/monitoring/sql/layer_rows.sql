-- The date, city and slug of every row in each warehouse layer.
-- uses: observations, forecasts, stg_current_weather, city_weather_daily
SELECT *, replace(lower(city_name), ' ', '_') AS slug
FROM (
    SELECT 'raw_current' AS layer, dt_utc::DATE AS day, city_name FROM observations
    UNION ALL
    SELECT 'raw_forecast', dt_utc::DATE, city_name FROM forecasts
    UNION ALL
    SELECT 'staging', observed_date, city_name FROM stg_current_weather
    UNION ALL
    SELECT 'mart', weather_date, city_name FROM city_weather_daily
)
