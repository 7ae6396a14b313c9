-- Every model row once for each of its columns that must be filled.
-- uses: stg_current_weather, stg_forecast_weather
-- uses: city_weather_daily, city_comparison, forecast_next24h
SELECT model, unnest(map_keys(nulls)) AS column_name, unnest(map_values(nulls)) AS is_null,
    city_name, row_time
FROM (
    SELECT 'stg_current_weather' AS model, city_name, observed_at_utc AS row_time, MAP {
        'city_name': city_name IS NULL,
        'observed_at_utc': observed_at_utc IS NULL,
        'temp_c': temp_c IS NULL,
        'humidity_pct': humidity_pct IS NULL
    } AS nulls
    FROM stg_current_weather
    UNION ALL
    SELECT 'stg_forecast_weather', city_name, forecast_at_utc, MAP {
        'city_name': city_name IS NULL,
        'forecast_at_utc': forecast_at_utc IS NULL,
        'precip_probability': precip_probability IS NULL
    }
    FROM stg_forecast_weather
    UNION ALL
    SELECT 'city_weather_daily', city_name, weather_date::TIMESTAMP, MAP {
        'city_name': city_name IS NULL,
        'weather_date': weather_date IS NULL,
        'avg_temp_c': avg_temp_c IS NULL,
        'avg_humidity_pct': avg_humidity_pct IS NULL,
        'dominant_weather': dominant_weather IS NULL
    }
    FROM city_weather_daily
    UNION ALL
    SELECT 'city_comparison', city_name, observed_at_utc, MAP {
        'city_name': city_name IS NULL,
        'temp_c': temp_c IS NULL,
        'temp_rank_hottest': temp_rank_hottest IS NULL
    }
    FROM city_comparison
    UNION ALL
    SELECT 'forecast_next24h', city_name, forecast_at_utc, MAP {
        'city_name': city_name IS NULL,
        'forecast_at_utc': forecast_at_utc IS NULL,
        'precip_probability_pct': precip_probability_pct IS NULL
    }
    FROM forecast_next24h
)
