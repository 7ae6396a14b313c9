-- Each fetch's probability of precipitation for a time ahead, and whether it was wet then.
-- uses: forecasts, observations
SELECT forecast.*, seen.weather_main IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow') AS was_wet
FROM (
    SELECT DISTINCT * FROM forecasts WHERE pop BETWEEN 0 AND 1 AND forecast_at_utc > ingested_at
) AS forecast
LEFT JOIN observations AS seen
    ON seen.city_name = forecast.city_name
    AND abs(seen.dt - forecast.dt) <= 1800
    AND seen.weather_main IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY forecast.city_name, forecast.dt, forecast.ingested_at
    ORDER BY abs(seen.dt - forecast.dt), seen.dt, seen.ingested_at DESC
) = 1
