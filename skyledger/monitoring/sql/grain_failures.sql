-- The keys that occur more than once in their model.
-- uses: stg_current_weather, stg_forecast_weather, city_weather_daily, city_comparison
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_forecast_weather' AS model, city_name, forecast_at_utc AS key_time, ingested_at
    FROM stg_forecast_weather
    UNION ALL
    SELECT 'stg_current_weather', city_name, observed_at_utc, NULL FROM stg_current_weather
    UNION ALL
    SELECT 'city_weather_daily', city_name, weather_date::TIMESTAMP, NULL FROM city_weather_daily
    UNION ALL
    SELECT 'city_comparison', city_name, NULL, NULL FROM city_comparison
)
GROUP BY ALL
HAVING count(*) > 1
