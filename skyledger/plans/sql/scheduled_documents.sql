-- The stamped documents that each scheduled run lands.
-- uses: city_verdicts
SELECT
    run_started_at || storage_key AS file_path,
    run_started_at AS landed_by,
    storage_key,
    endpoint,
    fetched_at,
    json_merge_patch(doc, json_object('ingested_at', fetched_at, 'pipeline_city_query', city))
        AS content
FROM city_verdicts
WHERE run_kind = 'scheduled' AND verdict = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY run_started_at, storage_key ORDER BY fetched_at DESC, response_id DESC, city DESC
) = 1
