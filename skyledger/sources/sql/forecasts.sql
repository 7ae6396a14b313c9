-- The raw forecasts with plain UTC timestamps.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(dt_utc)) AS dt_utc,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at
    ),
    make_timestamp(dt * 1000000) AS forecast_at_utc
FROM forecast_weather
