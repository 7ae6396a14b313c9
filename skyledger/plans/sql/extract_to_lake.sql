-- The documents that landing every good response leaves in the lake.
-- uses: city_verdicts
SELECT
    storage_key,
    endpoint,
    city AS pipeline_city_query,
    fetched_at AS ingested_at,
    len(list_distinct(json_keys(doc) || ['ingested_at', 'pipeline_city_query'])) AS top_level_keys
FROM city_verdicts
WHERE verdict = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY storage_key ORDER BY fetched_at DESC, response_id DESC, city DESC
) = 1
