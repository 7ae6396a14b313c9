-- The daily mart over the streamed files.
-- uses: watched_observations as current_weather, city_weather_daily
SELECT * FROM city_weather_daily
