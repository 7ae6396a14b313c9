-- Each registered city's service name, lookup key and slugs.
SELECT
    name,
    country,
    coalesce(owm_query, name) AS query_name,
    query_name || ',' || country AS lookup_key,
    replace(lower(name), ' ', '_') AS city_slug,
    replace(lower(query_name), ' ', '_') AS query_slug,
    count(*) OVER (PARTITION BY query_name) - 1 AS namesakes
FROM city_registry
