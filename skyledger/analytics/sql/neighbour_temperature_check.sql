-- Each city day's mean temperature against the median of its neighbours.
-- uses: daily_means, city_positions, city_neighbours
SELECT
    city_name,
    weather_date,
    hundredths / 100 AS avg_temp_c,
    count(nearby) AS neighbours,
    if(neighbours >= 3, median(nearby) / 100, NULL) AS neighbour_median,
    neighbours >= 3 AND abs(hundredths - median(nearby)) > 800 AS is_suspect
FROM daily_means
SEMI JOIN city_positions USING (city_name)
LEFT JOIN city_neighbours USING (city_name)
LEFT JOIN (
    SELECT city_name AS neighbour, weather_date, hundredths AS nearby FROM daily_means
) USING (neighbour, weather_date)
GROUP BY city_name, weather_date, hundredths
