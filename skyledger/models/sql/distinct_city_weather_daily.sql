-- The daily summary per city, with each observation counted once.
-- uses: latest_readings as current_weather, city_weather_daily
SELECT * FROM city_weather_daily
