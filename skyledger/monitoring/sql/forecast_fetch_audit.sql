-- Each loaded forecast with its number of intervals and of faults among them.
-- uses: forecasts
SELECT
    city_name,
    ingested_at,
    count(*) AS intervals,
    make_timestamp(min(dt) * 1000000) AS first_forecast_at,
    make_timestamp(max(dt) * 1000000) AS last_forecast_at,
    count(*) FILTER (step <> 10800) AS irregular_steps,
    count(*) FILTER (
        dt_txt IS DISTINCT FROM strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S')
    ) AS time_mismatches,
    count(*) FILTER (
        ("temp" BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100) IS NOT TRUE
    ) AS bad_readings,
    intervals >= 40 AND irregular_steps + time_mismatches + bad_readings = 0 AS passed
FROM (
    SELECT *, dt - lag(dt) OVER (PARTITION BY city_name, ingested_at ORDER BY dt) AS step
    FROM (SELECT DISTINCT * FROM forecasts)
)
GROUP BY city_name, ingested_at
