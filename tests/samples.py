"""Factories for test rows and documents. All cities, readings and responses are synthetic."""

import copy
import json
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.sources.dataset import TABLES, table_path

NOON = datetime(2025, 7, 3, 12, tzinfo=UTC)
SECOND = timedelta(seconds=1)

# Sentinel value that tells `copy_with_overrides` to delete a field.
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_response_ids = count(1)


def at(hours=0.0):
    """Return the timestamp offset from `NOON` by `hours`."""
    return NOON + timedelta(hours=hours)


def day(days):
    """Return the date offset from `NOON` by `days`."""
    return at(24 * days).date()


def to_epoch_seconds(timestamp):
    return int(timestamp.timestamp())


def make_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in TABLES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table, rows):
    """Create a DataFrame from dict rows using the schema of the given dataset table."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_dataset(folder, **tables):
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            table_path(str(folder), table),
        )
    return str(folder)


def city(name, alias=None, country="XA"):
    return {"name": name, "country": country, "owm_query": alias}


def reading(name="Alder", time=NOON, fetched=None, **values):
    """Build a raw observation or forecast row. `fetched` defaults to one minute after `time`."""
    ingested_at = fetched or time + timedelta(minutes=1)
    return dict(
        city_name=name,
        dt=to_epoch_seconds(time),
        dt_utc=time,
        ingested_at=ingested_at,
        **values,
    )


def interval(time=NOON, temp=21.5):
    return {
        "dt": to_epoch_seconds(time),
        "dt_txt": f"{time:%Y-%m-%d %H:%M:%S}",
        "main": {
            "temp": temp,
            "feels_like": 20,
            "temp_min": 18.25,
            "temp_max": 24.125,
            "pressure": 1011,
            "humidity": 55,
        },
        "weather": [
            {"id": 500, "main": "Rain", "description": "pluie légère", "icon": "10d"}
        ],
        "wind": {"speed": 3.5, "deg": 200, "gust": 6.25},
        "clouds": {"all": 75},
        "pop": 0.4,
        "rain": {"3h": 1.5},
    }


def current_body(name="Alder", time=NOON, temp=21.5):
    location = {
        "name": name,
        "id": 5_000_000_001,
        "coord": {"lat": 48.12345, "lon": 11.5},
    }
    sys_fields = {
        "country": "XA",
        "sunrise": to_epoch_seconds(time) - 20_000,
        "sunset": to_epoch_seconds(time) + 30_000,
    }
    return interval(time, temp) | location | {"sys": sys_fields, "visibility": 9000}


def forecast_body(name="Alder", time=NOON, temp=21.5, intervals=3):
    location = {
        "name": name,
        "id": 5_000_000_001,
        "country": "XA",
        "coord": {"lat": 48.1, "lon": 11},
    }
    forecast_times = [
        time + timedelta(hours=3 * (step + 1)) for step in range(intervals)
    ]
    return {
        "city": location,
        "list": [interval(forecast_time, temp) for forecast_time in forecast_times],
    }


BODY_FACTORIES = {"current": current_body, "forecast": forecast_body}


def document(endpoint="current", name="Alder", time=NOON, temp=21.5):
    """Build a response body with ingestion metadata."""
    metadata = {"ingested_at": time.isoformat(), "pipeline_city_query": name}
    return BODY_FACTORIES[endpoint](name, time, temp) | metadata


def copy_with_overrides(original, overrides):
    """Deep-copy a document and override values at dotted paths such as `list.0.main`."""
    result = copy.deepcopy(original)
    for path, value in overrides.items():
        *parent_keys, leaf_key = [
            int(key) if key.isdigit() else key for key in path.split(".")
        ]
        parent = result
        for key in parent_keys:
            parent = parent[key]
        if value is ABSENT:
            del parent[leaf_key]
        else:
            parent[leaf_key] = value
    return result


def serialize_body(body, indent=None):
    return (
        json.dumps(body, ensure_ascii=False, indent=indent)
        if isinstance(body, dict)
        else body
    )


def response(
    name="Alder", endpoint="current", run=NOON, kind="scheduled", after=1, **values
):
    """Build an API response row, valid by default, fetched `after` seconds into its run."""
    row = {
        "response_id": next(_response_ids),
        "run_kind": kind,
        "run_started_at": run,
        "endpoint": endpoint,
        "lookup_key": f"{name},XA",
        "fetched_at": run + timedelta(seconds=after),
        "http_status": 200,
        "body": BODY_FACTORIES.get(endpoint, current_body)(name, run),
    } | values
    return row | {"body": serialize_body(row["body"])}


def make_full_run_responses(names, run=NOON, kind="scheduled"):
    return [
        response(name, endpoint, run, kind)
        for name in names
        for endpoint in BODY_FACTORIES
    ]


def make_lake_path(endpoint="current", name="Alder", time=NOON, root="raw/owm"):
    slug = name.lower().replace(" ", "_")
    partition_path = f"city={slug}/{time:year=%Y/month=%m/day=%d/hour=%H}"
    return f"{root}/{endpoint}/{partition_path}/{slug}_{time:%Y%m%dT%H%M%SZ}.json"


def make_lake_file(
    endpoint="current", name="Alder", time=NOON, root="raw/owm", content=None
):
    text = serialize_body(
        document(endpoint, name, time) if content is None else content, indent=2
    )
    path = make_lake_path(endpoint, name, time, root)
    return {"file_path": path, "modified_at": time, "content": text}


def write_lake_files(root, files):
    """Write rows built by `make_lake_file` to disk."""
    for file in files:
        path = root / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        content = file["content"]
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
