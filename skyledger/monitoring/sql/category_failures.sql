-- The daily summaries whose dominant condition is not one of the service's categories.
-- uses: city_weather_daily
SELECT city_name, country, latitude, longitude, weather_date, dominant_weather, snapshot_count
FROM city_weather_daily
WHERE dominant_weather NOT IN (
    'Clear', 'Clouds', 'Rain', 'Drizzle', 'Thunderstorm', 'Snow', 'Mist', 'Smoke', 'Haze', 'Dust',
    'Fog', 'Sand', 'Ash', 'Squall', 'Tornado'
)
