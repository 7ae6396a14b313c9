-- The size and failed tests of everything that is built from the lake alone.
-- uses: load_current_weather as current_weather, load_forecast_weather as forecast_weather
-- uses: model_sizes, quality_suite
SELECT
    *,
    (SELECT count(*) FROM quality_suite WHERE model = dataset AND NOT passed) AS failed_tests
FROM model_sizes
