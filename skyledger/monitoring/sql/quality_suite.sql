-- The result of each declared data test.
-- uses: model_sizes, null_failures, grain_failures, category_failures
WITH declared (model, test_name, columns) AS (
    VALUES
        ('stg_current_weather', 'not_null', ['city_name', 'observed_at_utc']),
        ('stg_current_weather', 'not_null', ['temp_c', 'humidity_pct']),
        ('stg_forecast_weather', 'not_null', ['city_name', 'forecast_at_utc']),
        ('stg_forecast_weather', 'not_null', ['precip_probability']),
        ('city_weather_daily', 'not_null', ['city_name', 'weather_date', 'avg_temp_c']),
        ('city_weather_daily', 'not_null', ['avg_humidity_pct', 'dominant_weather']),
        ('city_weather_daily', 'accepted_values', ['dominant_weather']),
        ('city_comparison', 'not_null', ['city_name', 'temp_c', 'temp_rank_hottest']),
        ('city_comparison', 'unique', ['city_name']),
        ('forecast_next24h', 'not_null', ['city_name', 'forecast_at_utc', 'precip_probability_pct'])
),
failing AS (
    SELECT model, column_name, 'not_null' AS test_name FROM null_failures
    UNION ALL
    SELECT model, 'city_name', 'unique' FROM grain_failures
    UNION ALL
    SELECT 'city_weather_daily', 'dominant_weather', 'accepted_values' FROM category_failures
)
SELECT
    model, column_name, test_name,
    row_count AS rows_tested,
    count(failing.model) AS failures,
    failures = 0 AS passed
FROM (SELECT model, unnest(columns) AS column_name, test_name FROM declared)
JOIN model_sizes ON dataset = model
LEFT JOIN failing USING (model, column_name, test_name)
GROUP BY model, column_name, test_name, row_count
