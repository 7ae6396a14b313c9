-- Rows per raw table and date of ingestion, against the mean of the week before.
-- uses: observations, forecasts
WITH counted AS (
    SELECT
        'current_weather' AS source_table,
        ingested_at::DATE AS ingest_date,
        count(*) AS loaded,
        count(DISTINCT observations) AS different
    FROM observations
    GROUP BY ALL
    UNION ALL
    SELECT 'forecast_weather', ingested_at::DATE, count(*), count(DISTINCT forecasts)
    FROM forecasts
    GROUP BY ALL
),
dates AS (
    SELECT
        source_table,
        unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE
            AS ingest_date
    FROM counted
    GROUP BY source_table
)
SELECT
    source_table,
    ingest_date,
    coalesce(loaded, 0) AS row_count,
    coalesce(different, 0) AS distinct_rows,
    avg(row_count) OVER (
        PARTITION BY source_table ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS baseline,
    CASE
        WHEN row_count < baseline / 2 THEN 'low'
        WHEN row_count > baseline * 2 THEN 'high'
        ELSE 'none'
    END AS drift
FROM dates
LEFT JOIN counted USING (source_table, ingest_date)
