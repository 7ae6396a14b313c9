-- Each city beside every other within 50 km, by the haversine formula.
-- uses: city_positions
SELECT here.city_name, there.city_name AS neighbour
FROM city_positions AS here
JOIN city_positions AS there ON there.lat BETWEEN here.lat - 0.008 AND here.lat + 0.008
WHERE here.city_name <> there.city_name
    AND sin((here.lat - there.lat) / 2) ** 2
        + cos(here.lat) * cos(there.lat) * sin((here.lon - there.lon) / 2) ** 2
        <= sin(50 / 6371 / 2) ** 2
