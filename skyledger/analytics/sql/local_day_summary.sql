-- A summary per city and solar day, with each observation counted once.
-- uses: latest_readings
SELECT
    city_name,
    make_timestamp((dt + 3600 * floor(coalesce(lon, 0) / 15 + 0.5)::BIGINT) * 1000000)::DATE
        AS local_date,
    count(*) AS observations,
    avg("temp") AS avg_temp,
    min(temp_min) AS min_temp,
    max(temp_max) AS max_temp,
    avg(humidity) AS avg_humidity,
    last(sunset - sunrise ORDER BY dt) FILTER (sunset > sunrise) / 3600 AS daylight_hours
FROM latest_readings
GROUP BY ALL
