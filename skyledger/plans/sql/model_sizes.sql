-- The rows, cities and latest ingestion of both raw tables and all six models.
-- uses: stg_current_weather, stg_forecast_weather, weather_combined
-- uses: city_weather_daily, city_comparison, forecast_next24h
SELECT
    'stg_current_weather' AS dataset,
    count(*) AS row_count,
    count(DISTINCT city_name) AS city_count,
    max(ingested_at) AS last_ingested_at
FROM stg_current_weather
UNION ALL
SELECT 'stg_forecast_weather', count(*), count(DISTINCT city_name), max(ingested_at)
FROM stg_forecast_weather
UNION ALL
SELECT 'weather_combined', count(*), count(DISTINCT city_name), max(ingested_at)
FROM weather_combined
UNION ALL
SELECT 'city_weather_daily', count(*), count(DISTINCT city_name), max(last_ingested_at)
FROM city_weather_daily
UNION ALL
SELECT 'city_comparison', count(*), count(DISTINCT city_name), max(ingested_at)
FROM city_comparison
UNION ALL
SELECT 'forecast_next24h', count(*), count(DISTINCT city_name), max(ingested_at)
FROM forecast_next24h
UNION ALL
SELECT 'current_weather', count(*), count(DISTINCT city_name), max(ingested_at)::TIMESTAMP
FROM current_weather
UNION ALL
SELECT 'forecast_weather', count(*), count(DISTINCT city_name), max(ingested_at)::TIMESTAMP
FROM forecast_weather
