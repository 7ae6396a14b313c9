-- The runs of four or more equal temperatures that last a day or longer.
-- uses: latest_readings
SELECT
    city_name,
    make_timestamp(min(dt) * 1000000) AS stuck_from,
    make_timestamp(max(dt) * 1000000) AS stuck_to,
    "temp",
    count(*) AS observations
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY city_name ORDER BY dt)
        - row_number() OVER (PARTITION BY city_name, "temp" ORDER BY dt) AS run
    FROM latest_readings
    WHERE "temp" IS NOT NULL
)
GROUP BY city_name, "temp", run
HAVING count(*) >= 4 AND max(dt) - min(dt) >= 86400
