-- The jobs that would complete each recent date.
-- uses: status_matrix
SELECT
    status_date,
    status_date = max(status_date) OVER () AS is_latest,
    CASE
        WHEN mart_ok THEN '-'
        WHEN raw_ok THEN if(local_ok, 'transform', 'extract, transform')
        ELSE if(local_ok, 'load', 'extract')
    END AS actions
FROM status_matrix
