-- The listed JSON files below a root and endpoint, with what their folders say.
SELECT
    backend,
    size_bytes,
    replace(file_path, '\', '/') AS path,
    regexp_extract(path, 'owm/(current|forecast)/', 1) AS endpoint,
    nullif(regexp_extract(path, '/city=([^/]+)/', 1), '') AS city_slug,
    try_strptime(
        regexp_extract(path, '/year=\d{4}/')
        || regexp_extract(path, '/month=\d\d/')
        || regexp_extract(path, '/day=\d\d/'),
        '/year=%Y//month=%m//day=%d/'
    )::DATE AS write_date
FROM lake_listing
WHERE ends_with(path, '.json')
    AND regexp_matches(path, '^(raw/owm|raw/raw/owm|owm)/(current|forecast)/')
    AND (backend = 'local' OR starts_with(path, 'raw/owm/'))
