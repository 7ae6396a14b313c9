"""Explicit schemas for the input and raw tables. Schemas are never inferred from data."""

Columns = dict[str, str]

CURRENT = "current"
FORECAST = "forecast"
ENDPOINTS = (CURRENT, FORECAST)

CITY_REGISTRY: Columns = {"name": "string", "country": "string", "owm_query": "string"}

API_RESPONSES: Columns = {
    "response_id": "bigint",
    "run_kind": "string",
    "run_started_at": "timestamp",
    "endpoint": "string",
    "lookup_key": "string",
    "fetched_at": "timestamp",
    "http_status": "bigint",
    "body": "string",
    "transport_error": "string",
}

LAKE_FILES: Columns = {
    "file_path": "string",
    "modified_at": "timestamp",
    "content": "string",
}

LAKE_LISTING: Columns = {
    "file_path": "string",
    "backend": "string",
    "size_bytes": "bigint",
}

_LOCATION_TIME_COLUMNS: Columns = {
    "city_name": "string",
    "city_id": "bigint",
    "lat": "double",
    "lon": "double",
    "country": "string",
    "dt": "bigint",
    "dt_utc": "timestamp",
}

_METRIC_COLUMNS: Columns = {
    "temp": "double",
    "feels_like": "double",
    "temp_min": "double",
    "temp_max": "double",
    "pressure": "bigint",
    "humidity": "bigint",
    "wind_speed": "double",
    "wind_deg": "bigint",
    "wind_gust": "double",
}

AUDIT_COLUMNS: Columns = {"ingested_at": "timestamp", "pipeline_city_query": "string"}

CURRENT_WEATHER: Columns = {
    **_LOCATION_TIME_COLUMNS,
    **_METRIC_COLUMNS,
    "visibility": "bigint",
    "cloudiness": "bigint",
    "weather_id": "bigint",
    "weather_main": "string",
    "weather_desc": "string",
    "weather_icon": "string",
    "sunrise": "bigint",
    "sunset": "bigint",
    **AUDIT_COLUMNS,
}

FORECAST_WEATHER: Columns = {
    **_LOCATION_TIME_COLUMNS,
    "dt_txt": "string",
    **_METRIC_COLUMNS,
    "cloudiness": "bigint",
    "weather_main": "string",
    "weather_desc": "string",
    "pop": "double",
    "rain_3h": "double",
    "snow_3h": "double",
    **AUDIT_COLUMNS,
}

RAW_COLUMNS = {CURRENT: CURRENT_WEATHER, FORECAST: FORECAST_WEATHER}

# Raw rows that share this key come from the same fetch and are exact duplicates.
FETCH_KEY = ("city_name", "dt", "ingested_at")

# Identifies an observation or forecast time, regardless of how often it was fetched.
READING_KEY = ("city_name", "dt")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def parse_columns(ddl: str) -> Columns:
    """Parse a schema string such as `name string, size bigint` into a name-to-type mapping."""
    return dict(column.split() for column in ddl.split(","))
