-- The size of every table after each scheduled run.
-- uses: completeness_gate, scheduled_documents as lake_documents, checked_documents
WITH runs AS (
    SELECT DISTINCT run_started_at, gate_passed FROM completeness_gate
),
loads AS (
    SELECT run_started_at AS loaded_by, checked_documents.*
    FROM runs
    JOIN checked_documents
        ON fetched_at::DATE = run_started_at::DATE AND landed_by <= run_started_at
    WHERE gate_passed
    QUALIFY row_number() OVER (PARTITION BY loaded_by, storage_key ORDER BY landed_by DESC) = 1
),
observed AS (
    SELECT
        loaded_by,
        doc ->> '$.name' AS city_name,
        (
            doc ->> '$.sys.country',
            try_cast(doc ->> '$.coord.lat' AS DECIMAL(18, 4)),
            try_cast(doc ->> '$.coord.lon' AS DECIMAL(18, 4)),
            floor(try_cast(doc ->> '$.dt' AS BIGINT) / 86400)
        ) AS place_and_day
    FROM loads
    WHERE endpoint = 'current' AND reason IS NULL
),
forecast AS (
    SELECT
        loaded_by,
        doc ->> '$.city.name' AS city_name,
        try_cast(unnest(doc ->> '$.list[*].dt') AS BIGINT) AS dt
    FROM loads
    WHERE endpoint = 'forecast' AND reason IS NULL
),
builds AS (
    SELECT *, max(run_started_at) FILTER (gate_passed) OVER (ORDER BY run_started_at) AS built_at
    FROM runs
),
observed_cities AS (
    SELECT
        run_started_at, city_name,
        count(*) AS observations,
        count(DISTINCT place_and_day) AS city_days
    FROM builds
    JOIN observed ON loaded_by <= built_at
    GROUP BY ALL
),
forecast_cities AS (
    SELECT
        run_started_at, city_name,
        count(*) AS intervals,
        count(*) FILTER (dt - epoch(date_trunc('hour', built_at)) BETWEEN 0 AND 86399) AS ahead
    FROM builds
    JOIN forecast ON loaded_by <= built_at
    GROUP BY ALL
)
SELECT
    run_started_at,
    (SELECT count(*) FROM lake_documents WHERE landed_by = run_started_at) AS files_landed,
    gate_passed,
    coalesce(sum(observations), 0)::BIGINT AS current_rows,
    coalesce(sum(intervals), 0)::BIGINT AS forecast_rows,
    coalesce(sum(city_days), 0)::BIGINT AS daily_rows,
    count(observations) AS comparison_rows,
    coalesce(sum(ahead), 0)::BIGINT AS next24h_rows,
    coalesce(sum(greatest(ahead, 1)) FILTER (observations > 0), 0)::BIGINT AS combined_rows
FROM runs
LEFT JOIN (
    SELECT * FROM observed_cities FULL JOIN forecast_cities USING (run_started_at, city_name)
) USING (run_started_at)
GROUP BY run_started_at, gate_passed
