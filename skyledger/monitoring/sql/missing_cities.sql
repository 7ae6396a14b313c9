-- Every registered city, recent date and lake or raw layer without data.
-- uses: expected_cities, absent_cities, lake_inventory
SELECT day AS check_date, layer, city, count(*) OVER (PARTITION BY layer, city) AS missing_dates
FROM (
    SELECT day, layer, city FROM absent_cities WHERE starts_with(layer, 'raw_')
    UNION ALL
    SELECT day, 'lake_' || endpoint, city
    FROM (SELECT *, unnest(['current', 'forecast']) AS endpoint FROM expected_cities)
    ANTI JOIN (
        SELECT *, write_date AS day FROM lake_inventory WHERE backend = 'local'
    ) USING (endpoint, day, city_slug)
)
