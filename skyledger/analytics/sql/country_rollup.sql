-- Totals and the hottest city by country and day, by country, and overall.
-- uses: latest_readings
SELECT
    CASE grouping(country, weather_date)
        WHEN 0 THEN 'country_day'
        WHEN 1 THEN 'country'
        ELSE 'all'
    END AS rollup_level,
    country,
    weather_date,
    count(*) AS observations,
    count(DISTINCT city_name) AS city_count,
    avg("temp") AS avg_temp,
    max("temp") AS max_temp,
    first(city_name ORDER BY "temp" DESC, city_name) FILTER ("temp" IS NOT NULL) AS hottest_city
FROM latest_readings
GROUP BY ROLLUP (country, weather_date)
HAVING count(*) > 0
