-- Per city and forecast time, the raw row that was fetched last.
-- uses: forecasts
SELECT *
FROM forecasts
QUALIFY row_number() OVER (PARTITION BY city_name, dt ORDER BY ingested_at DESC) = 1
