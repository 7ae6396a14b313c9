-- How stale the fetched observations were, per date of ingestion.
-- uses: observations
SELECT
    ingested_at::DATE AS ingest_date,
    count(*) AS fetches,
    count(*) FILTER (delay >= 5400) AS late_fetches,
    count(*) FILTER (weather_date < ingested_at::DATE) AS earlier_date_fetches,
    count(*) FILTER (newest_before > dt) AS out_of_order_fetches,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag_seconds,
    max(delay) AS max_lag_seconds
FROM (
    SELECT
        *,
        epoch_us(ingested_at) // 1000000 - dt AS delay,
        max(dt) OVER (
            PARTITION BY city_name ORDER BY epoch_us(ingested_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM (SELECT DISTINCT * FROM observations)
)
GROUP BY ingest_date
