-- Each city's latest known position, in radians.
SELECT city_name, radians(lat) AS lat, radians(lon) AS lon
FROM current_weather
WHERE lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY dt DESC, ingested_at DESC) = 1
