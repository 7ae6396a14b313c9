-- Per hand-started run and city: its status, storage keys and first error.
-- uses: city_verdicts
WITH deciding AS (
    SELECT
        *,
        CASE
            WHEN verdict IN ('ok', 'no_response') THEN verdict
            WHEN verdict = 'http_error' THEN 'HTTP ' || http_status || ': ' || verdict
            ELSE 'Validation failed: ' || verdict
        END AS outcome
    FROM city_verdicts
    WHERE run_kind = 'manual'
    QUALIFY row_number() OVER (
        PARTITION BY run_started_at, city, endpoint ORDER BY fetched_at DESC, response_id DESC
    ) = 1
),
cities AS (
    SELECT
        run_started_at,
        city,
        coalesce(max(outcome) FILTER (endpoint = 'current'), 'no_response') AS of_current,
        coalesce(max(outcome) FILTER (endpoint = 'forecast'), 'no_response') AS of_forecast,
        max(storage_key) FILTER (endpoint = 'current') AS current_key,
        max(storage_key) FILTER (endpoint = 'forecast') AS forecast_key
    FROM deciding
    GROUP BY ALL
)
SELECT
    run_started_at,
    city,
    if(of_current = 'ok' AND of_forecast = 'ok', 'success', 'error') AS status,
    current_key,
    if(of_current = 'ok', forecast_key, NULL) AS forecast_key,
    coalesce(nullif(of_current, 'ok'), nullif(of_forecast, 'ok')) AS "error"
FROM cities
