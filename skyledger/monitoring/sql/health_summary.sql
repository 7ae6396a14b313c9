-- Whether each stage is fine on all checked dates, and else the job that repairs it.
-- uses: health_lake, health_raw, health_staging, health_mart
SELECT
    ['lake', 'raw', 'staging', 'mart'][stage_order] AS stage,
    stage_order,
    count(*) FILTER (status = 'OK') AS ok_dates,
    count(*) FILTER (status = 'WARN') AS warn_dates,
    count(*) FILTER (status = 'FAIL') AS fail_dates,
    ok_dates = 3 AS passed,
    if(passed, NULL, ['extract', 'load', 'build_staging', 'build_marts'][stage_order]) AS repair,
    bool_and(passed) OVER () AS healthy
FROM (
    SELECT 1::BIGINT AS stage_order, status FROM health_lake
    UNION ALL
    SELECT 2, status FROM health_raw
    UNION ALL
    SELECT 3, status FROM health_staging
    UNION ALL
    SELECT 4, status FROM health_mart
)
GROUP BY stage_order
