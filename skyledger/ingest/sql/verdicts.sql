-- Every response of the two endpoints with its verdict.
-- uses: responses
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM responses
    WHERE endpoint IN ('current', 'forecast')
),
checked AS (
    SELECT
        *,
        list_filter(
            CASE endpoint
                WHEN 'current' THEN ['coord', 'dt', 'main', 'name', 'weather', 'wind']
                ELSE ['city', 'list']
            END,
            lambda key: NOT list_contains(json_keys(doc), key)
        ) AS absent
    FROM parsed
)
SELECT
    * EXCLUDE (absent),
    CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN len(absent) > 0 THEN 'missing_keys'
        WHEN endpoint = 'forecast' THEN CASE
            WHEN json_array_length(doc, '$.list') = 0 THEN 'empty_list'
            WHEN NOT list_has_all(json_keys(doc, '$.list[0]'), ['main', 'dt_txt'])
                THEN 'bad_interval'
            ELSE 'ok'
        END
        WHEN json_array_length(doc, '$.weather') = 0 THEN 'bad_weather'
        -- The text of a JSON string keeps its quotes, so only a number survives these casts.
        WHEN (try_cast((doc -> '$.main.temp')::VARCHAR AS DOUBLE) BETWEEN -90 AND 60) IS NOT TRUE
            THEN 'bad_temperature'
        WHEN (try_cast((doc -> '$.main.humidity')::VARCHAR AS DOUBLE) BETWEEN 0 AND 100) IS NOT TRUE
            THEN 'bad_humidity'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict = 'missing_keys' THEN array_to_string(absent, ', ') END AS absent_keys
FROM checked
