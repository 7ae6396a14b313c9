-- Each city's latest raw observation.
-- uses: observations
SELECT
    city_name, make_timestamp(dt * 1000000) AS observed_at_utc, ingested_at,
    country, "temp", humidity, wind_speed, weather_main
FROM observations
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY dt DESC, ingested_at DESC) = 1
