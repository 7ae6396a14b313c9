-- The registered cities that each warehouse layer lacks, per checked date.
-- uses: recent_dates, layer_rows, absent_cities
SELECT
    day AS check_date,
    layer,
    coalesce(cities, 0) AS city_count,
    count(city_slug) AS missing_count,
    coalesce(string_agg(city_slug, ', ' ORDER BY city_slug), '-') AS missing_cities,
    CASE WHEN city_count = 0 THEN 'FAIL' WHEN missing_count > 0 THEN 'WARN' ELSE 'OK' END AS status
FROM (
    SELECT day, unnest(['raw_current', 'raw_forecast', 'staging', 'mart']) AS layer
    FROM recent_dates
    WHERE is_checked
)
LEFT JOIN (
    SELECT day, layer, count(DISTINCT city_name) AS cities FROM layer_rows GROUP BY ALL
) USING (day, layer)
LEFT JOIN absent_cities USING (day, layer)
GROUP BY day, layer, cities
