-- The requests made per date, kind of run and endpoint.
-- uses: responses
SELECT
    fetched_at::DATE AS fetch_date,
    run_kind,
    endpoint,
    count(*) AS requests,
    count(*) - count(DISTINCT (run_started_at, lookup_key)) AS repeats,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status = 401) AS unauthorised
FROM responses
GROUP BY ALL
