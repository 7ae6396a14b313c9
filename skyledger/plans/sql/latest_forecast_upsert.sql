-- The newest forecast per city and time, and whether the last day's fetches changed it.
-- uses: forecasts
SELECT
    city_name, forecast_at_utc, ingested_at, "temp", pop, weather_main,
    count(DISTINCT ingested_at) OVER slot AS fetch_count,
    CASE
        WHEN ingested_at < TIMESTAMP '2025-07-03' THEN 'kept'
        WHEN min(ingested_at) OVER slot < TIMESTAMP '2025-07-03' THEN 'updated'
        ELSE 'inserted'
    END AS "action"
FROM forecasts
WINDOW slot AS (PARTITION BY city_name, dt)
QUALIFY row_number() OVER (slot ORDER BY ingested_at DESC) = 1
