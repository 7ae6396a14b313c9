-- Each judged response once per registered city that it belongs to, with the key of a good one.
-- uses: verdicts, city_lookup_keys
SELECT
    verdicts.*,
    name AS city,
    CASE WHEN verdict = 'ok' THEN
        'raw/owm/' || endpoint || '/city=' || city_slug
        || strftime(fetched_at, '/year=%Y/month=%m/day=%d/hour=%H/')
        || city_slug || strftime(fetched_at, '_%Y%m%dT%H%M%SZ.json')
    END AS storage_key
FROM verdicts
JOIN city_lookup_keys USING (lookup_key)
