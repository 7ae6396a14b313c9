"""Staging layer: round raw readings, add unit suffixes to names and derive UTC time columns.

The projections are SQL strings so that the DataFrame functions and the catalog views share one
definition. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame

from skyledger.functions.numbers import rounded_sql
from skyledger.functions.times import MAX_EPOCH_SECONDS
from skyledger.schemas import CURRENT, FORECAST

_VALID_ROW_FILTER = "city_name IS NOT NULL AND dt IS NOT NULL"
_TIMESTAMP_SQL = "timestamp_seconds(dt)"
_DATE_SQL = f"to_date({_TIMESTAMP_SQL})"
_HOUR_SQL = f"bigint(hour({_TIMESTAMP_SQL}))"
_TIMESTAMP_OR_NULL_SQL = (
    f"timestamp_seconds(if(abs(double({{0}})) <= {MAX_EPOCH_SECONDS}, {{0}}, NULL))"
)

_LOCATION_COLUMNS = {
    "city_id": "city_id",
    "city_name": "city_name",
    "country": "country",
    "city_query": "pipeline_city_query",
    "latitude": rounded_sql("lat", 4),
    "longitude": rounded_sql("lon", 4),
    "epoch_ts": "dt",
}

_ATMOSPHERE_COLUMNS = {
    "temp_c": rounded_sql("temp", 2),
    "feels_like_c": rounded_sql("feels_like", 2),
    "temp_min_c": rounded_sql("temp_min", 2),
    "temp_max_c": rounded_sql("temp_max", 2),
    "pressure_hpa": "pressure",
    "humidity_pct": "humidity",
}

_CLOUD_WIND_COLUMNS = {
    "cloudiness_pct": "cloudiness",
    "wind_speed_mps": rounded_sql("wind_speed", 2),
    "wind_direction_deg": "wind_deg",
    "wind_gust_mps": rounded_sql("wind_gust", 2),
}

_CONDITION_COLUMNS = {
    "weather_category": "weather_main",
    "weather_description": "weather_desc",
}

_PROJECTIONS = {
    CURRENT: {
        **_LOCATION_COLUMNS,
        "observed_at_utc": _TIMESTAMP_SQL,
        "observed_date": _DATE_SQL,
        "observed_hour": _HOUR_SQL,
        "ingested_at": "ingested_at",
        **_ATMOSPHERE_COLUMNS,
        "visibility_m": "visibility",
        **_CLOUD_WIND_COLUMNS,
        "weather_code": "weather_id",
        **_CONDITION_COLUMNS,
        "weather_icon": "weather_icon",
        **{
            f"{name}_utc": _TIMESTAMP_OR_NULL_SQL.format(name)
            for name in ("sunrise", "sunset")
        },
    },
    FORECAST: {
        **_LOCATION_COLUMNS,
        "forecast_at_utc": _TIMESTAMP_SQL,
        "forecast_date": _DATE_SQL,
        "forecast_hour": _HOUR_SQL,
        "forecast_dt_txt": "dt_txt",
        "ingested_at": "ingested_at",
        **_ATMOSPHERE_COLUMNS,
        **_CLOUD_WIND_COLUMNS,
        **_CONDITION_COLUMNS,
        "precip_probability": rounded_sql("pop", 4),
        **{
            f"{name}_mm": f"coalesce({rounded_sql(name, 2)}, 0)"
            for name in ("rain_3h", "snow_3h")
        },
    },
}


def stage_current(raw_df: DataFrame) -> DataFrame:
    """Project raw observations to the 28 staging columns. Out-of-range sunrise/sunset is null."""
    return raw_df.filter(_VALID_ROW_FILTER).selectExpr(*_select_list(CURRENT))


def stage_forecast(raw_df: DataFrame) -> DataFrame:
    """Project raw forecasts to the 27 staging columns. Missing rain and snow default to zero."""
    return raw_df.filter(_VALID_ROW_FILTER).selectExpr(*_select_list(FORECAST))


def build_view_sql(endpoint: str, relation: str, date_column: str | None = None) -> str:
    """Build the SQL query for an endpoint's staging view over `relation`.

    Pass the relation's partition column as `date_column` to enable partition pruning for date
    filters on the view.
    """
    columns = ", ".join(_select_list(endpoint, date_column))
    return f"SELECT {columns} FROM {relation} WHERE {_VALID_ROW_FILTER}"


def _select_list(endpoint: str, date_column: str | None = None) -> list[str]:
    overrides = {_DATE_SQL: date_column} if date_column else {}
    return [
        f"{overrides.get(sql, sql)} AS {name}"
        for name, sql in _PROJECTIONS[endpoint].items()
    ]
