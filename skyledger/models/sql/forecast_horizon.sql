-- The staged forecasts for the 24 hours from the default clock's hour.
-- uses: stg_forecast_weather
SELECT *
FROM stg_forecast_weather
WHERE forecast_at_utc >= TIMESTAMP '2025-07-03 12:00:00'
    AND forecast_at_utc < TIMESTAMP '2025-07-04 12:00:00'
