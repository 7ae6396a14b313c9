-- Every lake document, parsed, with the first reason why it can't be loaded or else null.
-- Each fault is found by listing the JSON types at the paths that a rule is about.
-- uses: lake_documents
WITH parsed AS (
    SELECT * EXCLUDE (content), CASE WHEN json_valid(content) THEN json(content) END AS doc
    FROM lake_documents
),
parts AS (
    SELECT file_path, 'observation' AS kind, doc AS part, true AS gives_rows
    FROM parsed WHERE endpoint = 'current'
    UNION ALL
    SELECT file_path, 'head', doc, json_array_length(doc, '$.list') > 0
    FROM parsed WHERE endpoint = 'forecast'
    UNION ALL
    SELECT file_path, 'interval', unnest(json_extract(doc, '$.list[*]')), true
    FROM parsed WHERE endpoint = 'forecast'
),
rule_lists (kinds, wants, paths) AS (
    VALUES
        (['observation', 'interval'], 'object', ['main', 'wind', 'clouds']),
        (['observation', 'interval'], 'conditions', ['weather']),
        (['observation', 'interval'], 'value', ['dt']),
        (['observation', 'interval'], 'number', ['main.temp', 'main.feels_like', 'main.temp_min']),
        (['observation', 'interval'], 'number', ['main.temp_max', 'wind.speed', 'wind.gust']),
        (['observation', 'interval'], 'integer', ['dt', 'main.pressure', 'main.humidity']),
        (['observation', 'interval'], 'integer', ['wind.deg', 'clouds.all']),
        (['observation', 'interval'], 'text', ['weather[0].main', 'weather[0].description']),
        (['observation', 'head'], 'value', ['ingested_at']),
        (['observation', 'head'], 'time', ['ingested_at']),
        (['observation', 'head'], 'text', ['pipeline_city_query']),
        (['observation'], 'object', ['coord', 'sys']),
        (['observation'], 'value', ['name']),
        (['observation'], 'number', ['coord.lat', 'coord.lon']),
        (['observation'], 'integer', ['id', 'visibility', 'weather[0].id']),
        (['observation'], 'integer', ['sys.sunrise', 'sys.sunset']),
        (['observation'], 'text', ['name', 'sys.country', 'weather[0].icon']),
        (['head'], 'object', ['city', 'city.coord']),
        (['head'], 'list', ['list']),
        (['head'], 'value', ['city.name']),
        (['head'], 'number', ['city.coord.lat', 'city.coord.lon']),
        (['head'], 'integer', ['city.id']),
        (['head'], 'text', ['city.name', 'city.country']),
        (['interval'], 'object', ['rain', 'snow']),
        (['interval'], 'number', ['pop', 'rain.3h', 'snow.3h']),
        (['interval'], 'text', ['dt_txt'])
),
rules AS (
    SELECT kind, wants, '$.' || unnest(paths) AS path
    FROM (SELECT unnest(kinds) AS kind, wants, paths FROM rule_lists)
),
faults AS (
    SELECT
        file_path,
        json_type(part, path) AS found,
        CASE
            WHEN json_type(part) IS DISTINCT FROM 'OBJECT' THEN 1
            WHEN wants = 'object' AND found <> 'OBJECT' THEN 1
            WHEN wants = 'list' AND found <> 'ARRAY' THEN 1
            WHEN wants = 'conditions' AND found IS NOT NULL
                AND json_type(part, path || '[0]') IS DISTINCT FROM 'OBJECT' THEN 1
            WHEN gives_rows IS NOT TRUE THEN NULL
            WHEN coalesce(found, 'NULL') = 'NULL' THEN CASE WHEN wants = 'value' THEN 2 END
            WHEN wants = 'number' AND found NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 3
            WHEN wants = 'integer' AND found NOT IN ('BIGINT', 'UBIGINT') THEN 3
            WHEN wants = 'integer' AND try_cast(part ->> path AS BIGINT) IS NULL THEN 3
            WHEN wants = 'text' AND found <> 'VARCHAR' THEN 3
            WHEN wants = 'time' AND try_cast(part ->> path AS TIMESTAMPTZ) IS NULL THEN 3
        END AS fault
    FROM parts
    JOIN rules USING (kind)
)
SELECT
    parsed.*,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        ELSE ['bad_shape', 'missing_required', 'bad_type'][fault]
    END AS reason
FROM parsed
LEFT JOIN (SELECT file_path, min(fault) AS fault FROM faults GROUP BY ALL) USING (file_path)
