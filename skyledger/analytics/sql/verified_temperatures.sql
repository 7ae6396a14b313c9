-- Each fetch's plausible temperature for a time ahead, with the nearest plausible observed one.
-- uses: forecasts, observations
SELECT forecast.*, seen."temp" AS observed_temp
FROM (
    SELECT DISTINCT *
    FROM forecasts
    WHERE "temp" BETWEEN -20 AND 55 AND forecast_at_utc > ingested_at
) AS forecast
LEFT JOIN observations AS seen
    ON seen.city_name = forecast.city_name
    AND abs(seen.dt - forecast.dt) <= 1800
    AND seen."temp" BETWEEN -20 AND 55
QUALIFY row_number() OVER (
    PARTITION BY forecast.city_name, forecast.dt, forecast.ingested_at
    ORDER BY abs(seen.dt - forecast.dt), seen.dt, seen.ingested_at DESC
) = 1
