-- The daily summary per city. Means are taken over whole hundredths or tenths, so halves are exact.
-- uses: stg_current_weather
SELECT
    city_name, country, latitude, longitude, observed_date AS weather_date,
    round(avg(round(temp_c * 100))) / 100 + 0 AS avg_temp_c,
    min(temp_min_c) AS min_temp_c,
    max(temp_max_c) AS max_temp_c,
    round((max_temp_c - min_temp_c) * 100) / 100 AS temp_range_c,
    round(avg(round(feels_like_c * 100))) / 100 + 0 AS avg_feels_like_c,
    round(sum(humidity_pct * 10) / count(humidity_pct)) / 10 AS avg_humidity_pct,
    round(sum(pressure_hpa * 10) / count(pressure_hpa)) / 10 AS avg_pressure_hpa,
    round(avg(round(wind_speed_mps * 100))) / 100 AS avg_wind_speed_mps,
    max(wind_speed_mps) AS max_wind_speed_mps,
    round(avg(round(coalesce(wind_gust_mps, wind_speed_mps) * 100))) / 100 AS avg_wind_gust_mps,
    round(sum(visibility_m) / count(visibility_m)) AS avg_visibility_m,
    round(sum(cloudiness_pct * 10) / count(cloudiness_pct)) / 10 AS avg_cloudiness_pct,
    first(weather_category ORDER BY category_rows DESC, weather_category) AS dominant_weather,
    min(sunrise_utc) AS sunrise_utc,
    max(sunset_utc) AS sunset_utc,
    round(
        avg_temp_c
        + 0.33 * avg_humidity_pct / 100 * 6.105 * exp(17.27 * avg_temp_c / (237.7 + avg_temp_c))
        - 4,
        2
    ) + 0 AS heat_index_c,
    round(date_sub('minute', min(sunrise_utc), max(sunset_utc)) * 100 / 60) / 100 AS daylight_hours,
    count(*) AS snapshot_count,
    max(ingested_at) AS last_ingested_at
FROM (
    SELECT *, count(weather_category) OVER (
        PARTITION BY city_name, country, latitude, longitude, observed_date, weather_category
    ) AS category_rows
    FROM stg_current_weather
)
GROUP BY city_name, country, latitude, longitude, observed_date
