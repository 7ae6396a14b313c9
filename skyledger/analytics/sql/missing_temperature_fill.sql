-- Daily temperatures for cities without data, spreading from neighbour to neighbour.
-- uses: observations, city_positions, city_neighbours
WITH RECURSIVE known (weather_date, city_name, value, step) USING KEY (weather_date, city_name) AS (
    SELECT weather_date, city_name, avg("temp"), 0::BIGINT
    FROM observations
    SEMI JOIN city_positions USING (city_name)
    WHERE "temp" IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT weather_date, neighbour, avg(value), max(step) + 1
    FROM recurring.known
    JOIN city_neighbours USING (city_name)
    ANTI JOIN (
        SELECT weather_date, city_name AS neighbour FROM recurring.known
    ) USING (weather_date, neighbour)
    GROUP BY weather_date, neighbour
)
SELECT weather_date, city_name, value AS estimated_temp, step AS fill_round
FROM (
    SELECT city_name, unnest((SELECT list(DISTINCT weather_date) FROM known)) AS weather_date
    FROM city_positions
)
LEFT JOIN known USING (weather_date, city_name)
WHERE step IS DISTINCT FROM 0
