-- Per city and observation time, the raw row that was fetched last.
-- uses: observations
SELECT *
FROM observations
QUALIFY row_number() OVER (PARTITION BY city_name, dt ORDER BY ingested_at DESC) = 1
