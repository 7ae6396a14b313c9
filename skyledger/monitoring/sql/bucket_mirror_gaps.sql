-- The documents that are only on disk, only in the bucket, or in both.
-- uses: listed_documents
SELECT
    endpoint,
    write_date,
    count(*) FILTER ('local' IN backends AND 'bucket' IN backends) AS mirrored,
    count(*) FILTER ('local' IN backends AND 'bucket' NOT IN backends) AS local_only,
    count(*) FILTER ('local' NOT IN backends AND 'bucket' IN backends) AS bucket_only
FROM (
    SELECT endpoint, write_date, string_split(path, '/')[-1], list(backend) AS backends
    FROM listed_documents
    WHERE city_slug IS NOT NULL AND write_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
