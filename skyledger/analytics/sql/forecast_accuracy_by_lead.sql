-- The errors of temperature forecasts per country and whole days of lead.
-- uses: verified_temperatures
SELECT
    country,
    date_sub('day', ingested_at, forecast_at_utc) AS lead_day,
    count(*) AS pairs,
    avg("temp" - observed_temp) AS bias,
    avg(abs("temp" - observed_temp)) AS mae,
    sqrt(avg(("temp" - observed_temp) ** 2)) AS rmse
FROM verified_temperatures
WHERE observed_temp IS NOT NULL
GROUP BY ALL
