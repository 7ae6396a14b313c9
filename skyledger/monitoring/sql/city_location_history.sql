-- The successive versions of each city id's name, country and coordinates.
-- uses: stg_current_weather
WITH located AS (
    SELECT DISTINCT city_id, city_name, country, latitude, longitude, observed_at_utc, ingested_at
    FROM stg_current_weather
    WHERE COLUMNS('^(city_id|country|latitude|longitude)$') IS NOT NULL
),
placed AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY city_id ORDER BY observed_at_utc, ingested_at, city_name
        ) AS place
    FROM located
),
in_runs AS (
    SELECT
        *,
        place - row_number() OVER (
            PARTITION BY city_id, city_name, country, latitude, longitude ORDER BY place
        ) AS run
    FROM placed
)
SELECT
    city_id,
    row_number() OVER versions AS version_number,
    city_name, country, latitude, longitude,
    min(observed_at_utc) AS valid_from,
    lead(min(observed_at_utc)) OVER versions AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS fetch_count
FROM in_runs
GROUP BY city_id, city_name, country, latitude, longitude, run
WINDOW versions AS (PARTITION BY city_id ORDER BY min(place))
