-- A day-by-day outlook from each city's newest fetch.
-- uses: forecasts
WITH newest AS (
    SELECT DISTINCT *, forecast_at_utc::DATE AS forecast_date
    FROM forecasts
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY city_name)
)
SELECT
    city_name, forecast_date, ingested_at,
    count(*) AS interval_count,
    min(temp_min) AS min_temp,
    max(temp_max) AS max_temp,
    max(wind_speed) AS max_wind_speed,
    max(pop) AS max_pop,
    coalesce(sum(rain_3h), 0) AS rain_mm,
    coalesce(sum(snow_3h), 0) AS snow_mm,
    first(weather_main ORDER BY votes DESC, weather_main) AS dominant_weather
FROM (
    SELECT
        *,
        count(weather_main) OVER (PARTITION BY city_name, forecast_date, weather_main) AS votes
    FROM newest
    WHERE forecast_at_utc >= TIMESTAMP '2025-07-03 12:00:00'
)
GROUP BY ALL
