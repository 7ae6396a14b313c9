-- The latest conditions of all cities, ranked.
-- uses: latest_per_city
SELECT
    city_name, country, latitude, longitude, observed_at_utc,
    temp_c, feels_like_c, temp_min_c, temp_max_c, humidity_pct, pressure_hpa,
    wind_speed_mps, wind_direction_deg, wind_gust_mps,
    weather_category, weather_description, weather_icon, visibility_m, cloudiness_pct,
    sunrise_utc, sunset_utc, ingested_at,
    rank() OVER (ORDER BY temp_c DESC NULLS LAST) AS temp_rank_hottest,
    rank() OVER (ORDER BY humidity_pct DESC NULLS LAST) AS humidity_rank,
    rank() OVER (ORDER BY wind_speed_mps DESC NULLS LAST) AS wind_rank
FROM latest_per_city
