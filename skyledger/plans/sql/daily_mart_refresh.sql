-- The daily summaries of the dates that the last day's rows belong to.
-- uses: stg_current_weather, city_weather_daily
SELECT
    city_name, country, latitude, longitude, weather_date,
    avg_temp_c, dominant_weather, snapshot_count, previous_snapshot_count
FROM city_weather_daily
JOIN (
    SELECT
        (city_name, country, latitude, longitude, observed_date) AS city_day,
        count(*) FILTER (ingested_at < TIMESTAMP '2025-07-03') AS previous_snapshot_count
    FROM stg_current_weather
    GROUP BY ALL
) ON city_day IS NOT DISTINCT FROM (city_name, country, latitude, longitude, weather_date)
WHERE weather_date IN (
    SELECT observed_date FROM stg_current_weather WHERE ingested_at >= TIMESTAMP '2025-07-03'
)
