-- The place of every mart row on its dashboard.
-- uses: city_weather_daily, city_comparison, forecast_next24h
SELECT
    'city_weather_daily' AS mart,
    rank() OVER (ORDER BY weather_date DESC, city_name) AS position,
    city_name,
    weather_date::TIMESTAMP AS row_time
FROM city_weather_daily
UNION ALL
SELECT 'city_comparison', rank() OVER (ORDER BY temp_rank_hottest), city_name, observed_at_utc
FROM city_comparison
UNION ALL
SELECT
    'forecast_next24h',
    rank() OVER (ORDER BY city_name, forecast_at_utc),
    city_name,
    forecast_at_utc
FROM forecast_next24h
