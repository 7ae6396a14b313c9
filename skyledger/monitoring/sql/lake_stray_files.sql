-- The listed files that a load by date would never take.
SELECT
    backend, file_path, size_bytes,
    CASE
        WHEN NOT regexp_matches(path, '^(raw/){0,2}owm/') THEN 'unknown_root'
        WHEN NOT regexp_matches(path, '^(raw/){0,2}owm/(current|forecast)/') THEN 'unknown_endpoint'
        WHEN NOT ends_with(path, '.json') THEN 'not_json'
        WHEN try_strptime(
            regexp_extract(path, '/year=\d{4}/month=\d\d/day=\d\d/'), '/year=%Y/month=%m/day=%d/'
        ) IS NULL THEN 'no_date'
    END AS problem
FROM (SELECT *, replace(file_path, '\', '/') AS path FROM lake_listing)
WHERE problem IS NOT NULL
