-- The layers that hold each slug on each recent date.
-- uses: recent_dates, lake_inventory, observations, layer_rows
SELECT
    day AS status_date,
    city_slug,
    bool_or(layer = 'local current') AS local_current,
    bool_or(layer = 'local forecast') AS local_forecast,
    bool_or(layer = 'bucket current') AS bucket_current,
    bool_or(layer = 'bucket forecast') AS bucket_forecast,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    bool_or(layer = 'mart') AS in_mart
FROM (
    SELECT write_date AS day, city_slug, backend || ' ' || endpoint AS layer FROM lake_inventory
    UNION ALL
    SELECT dt_utc::DATE, replace(lower(coalesce(pipeline_city_query, city_name)), ' ', '_'), 'raw'
    FROM observations
    UNION ALL
    SELECT day, slug, layer FROM layer_rows WHERE layer = 'mart'
)
SEMI JOIN recent_dates USING (day)
GROUP BY ALL
