-- How the forecast for each city and time moved from fetch to fetch.
-- uses: forecasts
SELECT
    city_name,
    forecast_at_utc,
    count(*) AS fetch_count,
    first("temp" ORDER BY ingested_at) AS first_temp,
    last("temp" ORDER BY ingested_at) AS last_temp,
    max(step) AS largest_step,
    count(*) FILTER (changed) AS category_changes
FROM (
    SELECT
        *,
        abs("temp" - lag("temp") OVER fetches) AS step,
        weather_main <> lag(weather_main) OVER fetches AS changed
    FROM (SELECT DISTINCT * FROM forecasts WHERE "temp" IS NOT NULL)
    WINDOW fetches AS (PARTITION BY city_name, dt ORDER BY ingested_at)
)
GROUP BY ALL
HAVING count(*) >= 2
