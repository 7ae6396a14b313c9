-- The runs of three or more hot days.
-- uses: hot_days
SELECT
    city_name,
    min(weather_date) AS start_date,
    max(weather_date) AS end_date,
    count(*) AS spell_days,
    max(peak) AS peak_temp,
    first(weather_date ORDER BY peak DESC, weather_date) AS peak_date
FROM (
    SELECT
        *,
        weather_date - (row_number() OVER (PARTITION BY city_name ORDER BY weather_date))::INT
            AS spell
    FROM hot_days
)
GROUP BY city_name, spell
HAVING count(*) >= 3
