-- Each city's latest staged observation.
-- uses: stg_current_weather
SELECT DISTINCT ON (city_name) *
FROM stg_current_weather
ORDER BY city_name, epoch_ts DESC, ingested_at DESC
