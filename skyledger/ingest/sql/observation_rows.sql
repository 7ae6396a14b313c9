-- The raw row of every loadable current-weather document, copies included.
-- uses: checked_documents
SELECT
    doc ->> '$.name' AS city_name,
    (doc ->> '$.id')::BIGINT AS city_id,
    (doc ->> '$.coord.lat')::DOUBLE AS lat,
    (doc ->> '$.coord.lon')::DOUBLE AS lon,
    doc ->> '$.sys.country' AS country,
    (doc ->> '$.dt')::BIGINT AS dt,
    make_timestamp(dt * 1000000) AS dt_utc,
    (doc ->> '$.main.temp')::DOUBLE AS "temp",
    (doc ->> '$.main.feels_like')::DOUBLE AS feels_like,
    (doc ->> '$.main.temp_min')::DOUBLE AS temp_min,
    (doc ->> '$.main.temp_max')::DOUBLE AS temp_max,
    (doc ->> '$.main.pressure')::BIGINT AS pressure,
    (doc ->> '$.main.humidity')::BIGINT AS humidity,
    (doc ->> '$.wind.speed')::DOUBLE AS wind_speed,
    (doc ->> '$.wind.deg')::BIGINT AS wind_deg,
    (doc ->> '$.wind.gust')::DOUBLE AS wind_gust,
    (doc ->> '$.visibility')::BIGINT AS visibility,
    (doc ->> '$.clouds.all')::BIGINT AS cloudiness,
    (doc ->> '$.weather[0].id')::BIGINT AS weather_id,
    doc ->> '$.weather[0].main' AS weather_main,
    doc ->> '$.weather[0].description' AS weather_desc,
    doc ->> '$.weather[0].icon' AS weather_icon,
    (doc ->> '$.sys.sunrise')::BIGINT AS sunrise,
    (doc ->> '$.sys.sunset')::BIGINT AS sunset,
    make_timestamp(epoch_us((doc ->> '$.ingested_at')::TIMESTAMPTZ)) AS ingested_at,
    doc ->> '$.pipeline_city_query' AS pipeline_city_query,
    file_path
FROM (
    SELECT file_path, CASE WHEN reason IS NULL THEN doc END AS doc
    FROM checked_documents
    WHERE endpoint = 'current' AND reason IS NULL
)
