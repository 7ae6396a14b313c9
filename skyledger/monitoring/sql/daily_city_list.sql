-- The cities observed on each date, in alphabetical pages of fifty.
-- uses: observations
SELECT
    check_date,
    (place - 1) // 50 + 1 AS page,
    count(*) AS city_count,
    string_agg(city_name, ', ' ORDER BY city_name) AS cities
FROM (
    SELECT *, row_number() OVER (PARTITION BY check_date ORDER BY city_name) AS place
    FROM (SELECT DISTINCT dt_utc::DATE AS check_date, city_name FROM observations)
)
GROUP BY check_date, page
