-- Files and bytes per backend, endpoint, date and city.
-- uses: listed_documents
SELECT
    backend, endpoint, write_date, city_slug,
    count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes
FROM listed_documents
WHERE city_slug IS NOT NULL AND write_date IS NOT NULL
GROUP BY ALL
