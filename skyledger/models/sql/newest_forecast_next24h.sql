-- The outlook, with only the newest forecast for each city and time.
-- uses: newest_forecasts as forecast_weather, forecast_next24h
SELECT * FROM forecast_next24h
