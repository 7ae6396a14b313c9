-- The staged rows with an implausible temperature.
-- uses: stg_current_weather, stg_forecast_weather
SELECT *, if(temp_c < -20, 'low', 'high') AS side
FROM (
    SELECT
        'stg_current_weather' AS model,
        city_name, observed_at_utc AS row_time, ingested_at, temp_c
    FROM stg_current_weather
    UNION ALL
    SELECT 'stg_forecast_weather', city_name, forecast_at_utc, ingested_at, temp_c
    FROM stg_forecast_weather
)
WHERE temp_c NOT BETWEEN -20 AND 55
