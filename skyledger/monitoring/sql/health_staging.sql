-- Staged observations and their cities, per checked date.
-- uses: recent_dates, stg_current_weather
SELECT
    day AS check_date,
    count(city_name) AS row_count,
    count(DISTINCT city_name) AS city_count,
    (SELECT count(*) FROM city_registry) AS expected_cities,
    CASE
        WHEN row_count = 0 THEN 'FAIL'
        WHEN city_count < (SELECT count(*) FROM city_registry) THEN 'WARN'
        ELSE 'OK'
    END AS status
FROM recent_dates
LEFT JOIN stg_current_weather ON observed_date = day
WHERE is_checked
GROUP BY day
