-- Each city's latest observation beside its forecasts for the next 24 hours.
-- uses: latest_per_city, forecast_horizon
SELECT
    city_name, now.city_id, now.country, now.latitude, now.longitude,
    observed_at_utc, observed_date,
    now.temp_c AS current_temp_c,
    now.feels_like_c AS current_feels_like_c,
    now.humidity_pct AS current_humidity_pct,
    now.pressure_hpa AS current_pressure_hpa,
    now.wind_speed_mps AS current_wind_speed_mps,
    now.wind_direction_deg AS current_wind_direction_deg,
    now.weather_category AS current_weather_category,
    now.weather_description AS current_weather_description,
    now.visibility_m AS current_visibility_m,
    now.cloudiness_pct AS current_cloudiness_pct,
    sunrise_utc, sunset_utc, forecast_at_utc, forecast_hour,
    ahead.temp_c AS forecast_temp_c,
    ahead.temp_min_c AS forecast_temp_min_c,
    ahead.temp_max_c AS forecast_temp_max_c,
    ahead.humidity_pct AS forecast_humidity_pct,
    ahead.wind_speed_mps AS forecast_wind_speed_mps,
    ahead.weather_category AS forecast_weather_category,
    ahead.precip_probability AS forecast_precip_prob,
    ahead.rain_3h_mm AS forecast_rain_3h_mm,
    now.ingested_at
FROM latest_per_city AS now
LEFT JOIN forecast_horizon AS ahead USING (city_name)
