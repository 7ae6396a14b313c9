-- When each registered city last reported.
-- uses: observations
SELECT
    name AS city,
    max(ingested_at) AS latest_ingestion,
    make_timestamp(max(dt) * 1000000) AS latest_observation,
    date_sub('minute', latest_ingestion, TIMESTAMP '2025-07-03 12:30:00') AS minutes_ago,
    CASE WHEN minutes_ago < 90 THEN 'OK' WHEN minutes_ago >= 90 THEN 'WARN' ELSE 'FAIL' END
        AS status
FROM city_registry
LEFT JOIN observations ON name = coalesce(pipeline_city_query, city_name)
GROUP BY name
