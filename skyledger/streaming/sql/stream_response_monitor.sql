-- Responses by verdict, per endpoint and quarter hour.
-- uses: verdicts
SELECT
    endpoint,
    time_bucket(INTERVAL 15 MINUTES, fetched_at) AS window_start,
    count(*) AS responses,
    count(*) FILTER (verdict = 'ok') AS ok_responses,
    count(*) FILTER (verdict = 'http_error') AS http_errors,
    count(*) FILTER (verdict = 'no_response') AS unanswered,
    count(*) - ok_responses - http_errors - unanswered AS invalid_responses
FROM verdicts
GROUP BY endpoint, window_start
