-- Temperatures at whole hours, observed or interpolated over at most seven hours.
-- uses: latest_readings
WITH steps AS (
    SELECT
        city_name, dt, "temp",
        lead(dt) OVER later AS next_dt,
        lead("temp") OVER later AS next_temp
    FROM latest_readings
    WHERE "temp" IS NOT NULL
    WINDOW later AS (PARTITION BY city_name ORDER BY dt)
)
SELECT city_name, make_timestamp(dt * 1000000) AS hour_utc, "temp", true AS is_observed
FROM steps
WHERE dt % 3600 = 0
UNION ALL
SELECT
    city_name,
    make_timestamp(mark * 1000000),
    "temp" + (next_temp - "temp") * (mark - dt) / (next_dt - dt),
    false
FROM (
    SELECT *, unnest(range((floor(dt / 3600)::BIGINT + 1) * 3600, next_dt, 3600)) AS mark
    FROM steps
    WHERE next_dt - dt <= 7 * 3600
)
