-- Where and how each model is published, and its size.
-- uses: model_sizes
SELECT
    prefix || dataset AS model, schema_name, "materialized", row_count, city_count,
    column_count::BIGINT AS column_count
FROM model_sizes
JOIN (
    VALUES
        ('', 'stg_current_weather', 'stg_weather', 'view', 28),
        ('', 'stg_forecast_weather', 'stg_weather', 'view', 27),
        ('int_', 'weather_combined', 'stg_weather', 'table', 30),
        ('mart_', 'city_weather_daily', 'mart_weather', 'table', 24),
        ('mart_', 'city_comparison', 'mart_weather', 'table', 25),
        ('mart_', 'forecast_next24h', 'mart_weather', 'table', 15)
) AS published (prefix, dataset, schema_name, "materialized", column_count) USING (dataset)
