-- Every value inside the answered bodies, counted by path and JSON type.
-- uses: responses
WITH RECURSIVE members AS (
    SELECT response_id, endpoint, fetched_at, '' AS path, doc AS member
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM responses)
    WHERE http_status = 200 AND json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT
        response_id, endpoint, fetched_at,
        path || coalesce('.' || unnest(json_keys(member)), '[]'),
        unnest(json_extract(member, '$.*') || json_extract(member, '$[*]'))
    FROM members
    WHERE json_type(member) IN ('OBJECT', 'ARRAY')
)
SELECT
    endpoint,
    path[2:] AS field_path,
    CASE
        WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(member) = 'VARCHAR' THEN 'string'
        ELSE coalesce(lower(json_type(member)), 'null')
    END AS json_type,
    count(*) AS value_count,
    count(DISTINCT response_id) AS response_count,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM members
WHERE path <> ''
GROUP BY ALL
