-- The city days that only the archive has.
-- uses: observations
SELECT
    city_name,
    weather_date,
    count(*) AS rows_added,
    min("temp") AS min_temp,
    max("temp") AS max_temp,
    make_timestamp(epoch_us(max(ingested_at))) AS last_ingested_at
FROM (
    SELECT *, make_timestamp(dt * 1000000)::DATE AS weather_date
    FROM backfill_weather
    QUALIFY row_number() OVER (PARTITION BY city_name, dt ORDER BY ingested_at DESC) = 1
)
ANTI JOIN observations USING (city_name, weather_date)
GROUP BY ALL
