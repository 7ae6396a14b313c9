-- OK or MISSING per layer and recent date, with the cities that the daily mart lacks.
-- uses: status_matrix, absent_cities
SELECT
    status_date,
    if(local_current_cities + local_forecast_cities > 0, 'OK', 'MISSING') AS local_status,
    if(bucket_current_cities + bucket_forecast_cities > 0, 'OK', 'MISSING') AS bucket_status,
    if(raw_ok, 'OK', 'MISSING') AS raw_status,
    if(mart_ok, 'OK', 'MISSING') AS mart_status,
    mart_cities,
    coalesce(slugs, '-') AS missing_cities
FROM status_matrix
LEFT JOIN (
    SELECT day AS status_date, string_agg(city_slug, ', ' ORDER BY city_slug) AS slugs
    FROM absent_cities
    WHERE layer = 'mart'
    GROUP BY day
) USING (status_date)
