-- An unrounded summary per city and date.
-- uses: observations
SELECT
    city_name,
    weather_date,
    count(*) AS snapshot_count,
    avg("temp") AS avg_temp,
    avg(humidity) AS avg_humidity,
    min(temp_min) AS min_temp,
    max(temp_max) AS max_temp,
    max(wind_speed) AS max_wind_speed,
    max(ingested_at) AS last_ingested_at
FROM observations
GROUP BY ALL
