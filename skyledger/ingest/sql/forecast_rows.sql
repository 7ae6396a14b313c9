-- The raw rows of every loadable forecast document, copies included.
-- uses: checked_documents
SELECT
    city ->> '$.name' AS city_name,
    (city ->> '$.id')::BIGINT AS city_id,
    (city ->> '$.coord.lat')::DOUBLE AS lat,
    (city ->> '$.coord.lon')::DOUBLE AS lon,
    city ->> '$.country' AS country,
    (entry ->> '$.dt')::BIGINT AS dt,
    make_timestamp(dt * 1000000) AS dt_utc,
    entry ->> '$.dt_txt' AS dt_txt,
    (entry ->> '$.main.temp')::DOUBLE AS "temp",
    (entry ->> '$.main.feels_like')::DOUBLE AS feels_like,
    (entry ->> '$.main.temp_min')::DOUBLE AS temp_min,
    (entry ->> '$.main.temp_max')::DOUBLE AS temp_max,
    (entry ->> '$.main.pressure')::BIGINT AS pressure,
    (entry ->> '$.main.humidity')::BIGINT AS humidity,
    (entry ->> '$.wind.speed')::DOUBLE AS wind_speed,
    (entry ->> '$.wind.deg')::BIGINT AS wind_deg,
    (entry ->> '$.wind.gust')::DOUBLE AS wind_gust,
    (entry ->> '$.clouds.all')::BIGINT AS cloudiness,
    entry ->> '$.weather[0].main' AS weather_main,
    entry ->> '$.weather[0].description' AS weather_desc,
    (entry ->> '$.pop')::DOUBLE AS pop,
    (entry ->> '$.rain.3h')::DOUBLE AS rain_3h,
    (entry ->> '$.snow.3h')::DOUBLE AS snow_3h,
    make_timestamp(epoch_us(stamp::TIMESTAMPTZ)) AS ingested_at,
    pipeline_city_query,
    file_path,
    place
FROM (
    SELECT
        file_path,
        doc -> '$.city' AS city,
        doc ->> '$.ingested_at' AS stamp,
        doc ->> '$.pipeline_city_query' AS pipeline_city_query,
        unnest(json_extract(doc, '$.list[*]')) AS entry,
        generate_subscripts(json_extract(doc, '$.list[*]'), 1) AS place
    FROM checked_documents
    WHERE endpoint = 'forecast' AND reason IS NULL
)
