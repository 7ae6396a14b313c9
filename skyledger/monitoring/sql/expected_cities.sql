-- Every registered city on each recent date.
-- uses: city_lookup_keys, recent_dates
SELECT name AS city, city_slug, query_slug, unnest((SELECT list(day) FROM recent_dates)) AS day
FROM city_lookup_keys
