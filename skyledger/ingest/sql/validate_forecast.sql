-- The verdict on every forecast response.
-- uses: verdicts
SELECT
    response_id,
    verdict,
    absent_keys,
    CASE
        WHEN verdict IN ('ok', 'bad_interval') THEN json_array_length(doc, '$.list')::BIGINT
    END AS interval_count
FROM verdicts
WHERE endpoint = 'forecast'
