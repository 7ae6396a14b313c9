-- The responses that are not landed.
-- uses: verdicts, city_lookup_keys
SELECT
    response_id, run_started_at, endpoint, lookup_key,
    name AS city,
    if(verdict = 'ok', 'unregistered_city', verdict) AS verdict,
    http_status
FROM verdicts
LEFT JOIN city_lookup_keys USING (lookup_key)
WHERE verdict <> 'ok' OR name IS NULL
