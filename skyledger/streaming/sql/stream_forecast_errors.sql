-- The last forecast for each city and time, beside the observation nearest to it.
-- uses: forecasts, observations
SELECT
    city_name,
    forecast_at_utc,
    forecast.ingested_at AS issued_at,
    make_timestamp(seen.dt * 1000000) AS observed_at_utc,
    forecast."temp" AS forecast_temp,
    seen."temp" AS observed_temp,
    forecast_temp - observed_temp AS temp_error
FROM (
    SELECT *
    FROM forecasts
    WHERE "temp" IS NOT NULL AND ingested_at < forecast_at_utc
    QUALIFY row_number() OVER (PARTITION BY city_name, dt ORDER BY ingested_at DESC) = 1
) AS forecast
JOIN observations AS seen USING (city_name)
WHERE seen."temp" IS NOT NULL AND abs(seen.dt - forecast.dt) <= 1800
QUALIFY row_number() OVER (
    PARTITION BY city_name, forecast.dt
    ORDER BY abs(seen.dt - forecast.dt), seen.dt, seen.ingested_at DESC
) = 1
