-- The age of the newest load of observations at three clocks.
-- uses: observations
SELECT
    as_of,
    latest_ingestion,
    date_sub('minute', latest_ingestion, as_of) AS minutes_ago,
    distinct_dates, earliest_date, latest_date, total_rows,
    CASE WHEN total_rows = 0 THEN 'FAIL' WHEN minutes_ago < 90 THEN 'OK' ELSE 'WARN' END AS status,
    CASE WHEN status = 'WARN' THEN if(minutes_ago < 1440, 'missed_run', 'stale') END AS warning,
    CASE WHEN warning = 'stale' THEN minutes_ago // 1440 END AS days_old
FROM (
    SELECT
        unnest(['2025-07-03 12:30', '2025-07-03 18:30', '2025-07-06 00:00']::TIMESTAMP[]) AS as_of,
        max(ingested_at) AS latest_ingestion,
        count(DISTINCT dt_utc::DATE) AS distinct_dates,
        min(dt_utc)::DATE AS earliest_date,
        max(dt_utc)::DATE AS latest_date,
        count(*) AS total_rows
    FROM observations
)
