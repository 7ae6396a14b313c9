-- The outlook, with each city's warmest rows per date flagged.
-- uses: forecast_horizon
SELECT
    city_name, country, forecast_at_utc, forecast_date, forecast_hour,
    COLUMNS('^(temp.*_c|humidity_pct|wind_speed_mps|weather_category)$') AS "forecast_\1",
    round(precip_probability::DECIMAL(18, 4) * 100, 1)::DOUBLE AS precip_probability_pct,
    rain_3h_mm AS forecast_rain_3h_mm,
    rank() OVER (PARTITION BY city_name, forecast_date ORDER BY temp_c DESC NULLS LAST) = 1
        AS is_peak_temp_hour,
    ingested_at
FROM forecast_horizon
