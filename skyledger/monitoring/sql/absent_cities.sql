-- The registered cities that a warehouse layer has under neither of their names.
-- uses: expected_cities, layer_rows
SELECT *
FROM (
    SELECT *, unnest(['raw_current', 'raw_forecast', 'staging', 'mart']) AS layer
    FROM expected_cities
)
ANTI JOIN (SELECT layer, day, slug AS city_slug FROM layer_rows) USING (layer, day, city_slug)
ANTI JOIN (SELECT layer, day, slug AS query_slug FROM layer_rows) USING (layer, day, query_slug)
