-- Staged forecasts. The cast through text rounds a double as its decimal digits read.
SELECT
    city_id, city_name, country, pipeline_city_query AS city_query,
    lat::VARCHAR::DECIMAL(18, 4)::DOUBLE AS latitude,
    lon::VARCHAR::DECIMAL(18, 4)::DOUBLE AS longitude,
    dt AS epoch_ts,
    make_timestamp(dt * 1000000) AS forecast_at_utc,
    forecast_at_utc::DATE AS forecast_date,
    hour(forecast_at_utc) AS forecast_hour,
    dt_txt AS forecast_dt_txt,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at,
    "temp"::VARCHAR::DECIMAL(18, 2)::DOUBLE AS temp_c,
    feels_like::VARCHAR::DECIMAL(18, 2)::DOUBLE AS feels_like_c,
    temp_min::VARCHAR::DECIMAL(18, 2)::DOUBLE AS temp_min_c,
    temp_max::VARCHAR::DECIMAL(18, 2)::DOUBLE AS temp_max_c,
    pressure AS pressure_hpa, humidity AS humidity_pct, cloudiness AS cloudiness_pct,
    wind_speed::VARCHAR::DECIMAL(18, 2)::DOUBLE AS wind_speed_mps,
    wind_deg AS wind_direction_deg,
    wind_gust::VARCHAR::DECIMAL(18, 2)::DOUBLE AS wind_gust_mps,
    weather_main AS weather_category, weather_desc AS weather_description,
    pop::VARCHAR::DECIMAL(18, 4)::DOUBLE AS precip_probability,
    coalesce(rain_3h, 0)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS rain_3h_mm,
    coalesce(snow_3h, 0)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS snow_3h_mm
FROM forecast_weather
WHERE city_name IS NOT NULL AND dt IS NOT NULL
