-- The verdict on every current-weather response.
-- uses: verdicts
SELECT response_id, verdict, absent_keys
FROM verdicts
WHERE endpoint = 'current'
