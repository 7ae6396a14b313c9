-- Each hot city day with the region that chains of hot neighbours put it in.
-- uses: hot_days, city_positions, city_neighbours
WITH RECURSIVE reached AS (
    SELECT weather_date, city_name, city_name AS origin
    FROM hot_days
    SEMI JOIN city_positions USING (city_name)
    UNION
    SELECT weather_date, neighbour, origin
    FROM reached
    JOIN city_neighbours USING (city_name)
    SEMI JOIN (
        SELECT weather_date, city_name AS neighbour FROM hot_days
    ) USING (weather_date, neighbour)
    WHERE origin < neighbour
)
SELECT
    weather_date, city_name, region_name,
    count(*) OVER region AS region_cities,
    max(peak) OVER region AS region_peak_temp
FROM (SELECT weather_date, city_name, min(origin) AS region_name FROM reached GROUP BY ALL)
JOIN hot_days USING (weather_date, city_name)
WINDOW region AS (PARTITION BY weather_date, region_name)
