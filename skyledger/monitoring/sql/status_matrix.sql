-- The number of cities in each layer per recent date, and whether the layer is complete.
-- uses: recent_dates, status_by_city, expected_cities
SELECT
    day AS status_date,
    count(*) FILTER (local_current) AS local_current_cities,
    count(*) FILTER (local_forecast) AS local_forecast_cities,
    count(*) FILTER (bucket_current) AS bucket_current_cities,
    count(*) FILTER (bucket_forecast) AS bucket_forecast_cities,
    coalesce(sum(raw_rows), 0)::BIGINT AS raw_rows,
    count(*) FILTER (raw_rows > 0) AS raw_cities,
    count(*) FILTER (in_mart) AS mart_cities,
    day NOT IN (
        SELECT day
        FROM expected_cities
        ANTI JOIN (
            SELECT status_date AS day, city_slug
            FROM status_by_city
            WHERE local_current AND local_forecast
        ) USING (day, city_slug)
    ) AS local_ok,
    raw_cities > 0 AS raw_ok,
    mart_cities >= (SELECT count(*) FROM city_registry) AS mart_ok
FROM recent_dates
LEFT JOIN status_by_city ON status_date = day
GROUP BY day
