-- Every JSON file below a lake root and endpoint, copies included.
SELECT
    file_path,
    content,
    regexp_extract(file_path, 'owm/(current|forecast)/', 1) AS endpoint,
    regexp_extract(file_path, '^(raw/)*owm') AS root,
    list_position(['raw/owm', 'raw/raw/owm', 'owm'], root) AS precedence,
    string_split(file_path, '/')[-1] AS file_name,
    try_strptime(
        regexp_extract(file_path, '/year=\d{4}/month=\d\d/day=\d\d/'), '/year=%Y/month=%m/day=%d/'
    )::DATE AS write_date
FROM lake_files
WHERE regexp_matches(file_path, '^(raw/owm|raw/raw/owm|owm)/(current|forecast)/')
    AND ends_with(file_path, '.json')
