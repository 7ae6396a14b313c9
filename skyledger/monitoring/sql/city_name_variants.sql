-- The names under which the service has reported a city id that has more than one.
-- uses: observations
SELECT
    city_id,
    city_name,
    count(*) AS row_count,
    max(ingested_at) AS last_ingested_at,
    first(city_name) OVER (PARTITION BY city_id ORDER BY count(*) DESC, city_name) AS usual_name
FROM observations
WHERE city_id IS NOT NULL
GROUP BY city_id, city_name
QUALIFY count(*) OVER (PARTITION BY city_id) > 1
