-- The observations whose temperature changed when they were fetched again.
-- uses: observations
SELECT
    city_name,
    make_timestamp(dt * 1000000) AS observed_at_utc,
    first("temp" ORDER BY ingested_at) AS first_temp,
    last("temp" ORDER BY ingested_at) AS last_temp,
    max("temp") - min("temp") AS temp_spread,
    max(ingested_at) AS last_ingested_at
FROM observations
WHERE "temp" IS NOT NULL
GROUP BY city_name, dt
HAVING count(DISTINCT "temp") > 1
