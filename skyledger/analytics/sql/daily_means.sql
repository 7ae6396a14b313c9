-- Each city day's exact mean temperature, in hundredths, with halves rounded away from zero.
-- uses: observations
SELECT
    city_name,
    weather_date,
    (sign(total) * ((2 * abs(total) + unit) // (2 * unit)))::BIGINT AS hundredths
FROM (
    SELECT
        city_name,
        weather_date,
        (sum("temp"::VARCHAR::DECIMAL(18, 10)) * 10000000000)::HUGEINT AS total,
        count(*) * 100000000 AS unit
    FROM observations
    WHERE "temp" IS NOT NULL
    GROUP BY ALL
)
