-- The raw observations with plain UTC timestamps and the date of each.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(dt_utc)) AS dt_utc,
        make_timestamp(epoch_us(ingested_at)) AS ingested_at
    ),
    make_timestamp(dt * 1000000)::DATE AS weather_date
FROM current_weather
