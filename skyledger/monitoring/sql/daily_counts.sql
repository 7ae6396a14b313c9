-- Rows and cities per warehouse layer and date.
-- uses: layer_rows
SELECT layer, day AS check_date, count(*) AS row_count, count(DISTINCT city_name) AS city_count
FROM layer_rows
GROUP BY ALL
