-- The rows of the three marts, per checked date.
-- uses: recent_dates, city_weather_daily, city_comparison, forecast_next24h
SELECT
    day AS check_date,
    count(city_name) AS daily_rows,
    count(DISTINCT city_name) AS daily_cities,
    (SELECT count(*) FROM forecast_next24h WHERE forecast_date = day) AS forecast_rows,
    (SELECT count(*) FROM city_comparison) AS comparison_rows,
    CASE
        WHEN daily_rows = 0 THEN 'FAIL'
        WHEN daily_cities < (SELECT count(*) FROM city_registry) THEN 'WARN'
        ELSE 'OK'
    END AS status
FROM recent_dates
LEFT JOIN city_weather_daily ON weather_date = day
WHERE is_checked
GROUP BY day
