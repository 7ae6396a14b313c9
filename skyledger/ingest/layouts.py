"""Schemas, raw column mappings and validation rules for API documents."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.strict_json import TOO_DEEP, JsonValue, are_unambiguous_strings
from skyledger.functions.times import MAX_EPOCH_SECONDS, parse_iso
from skyledger.schemas import CURRENT, CURRENT_WEATHER, FORECAST, FORECAST_WEATHER

# Reasons for rejecting a file, in priority order. If several apply, the first is reported.
REJECTION_REASONS = ("bad_json", "bad_shape", "missing_required", "bad_type", TOO_DEEP)
BAD_JSON, BAD_SHAPE, MISSING_REQUIRED, BAD_TYPE, UNREADABLE = range(
    len(REJECTION_REASONS)
)

REQUIRED_COLUMNS = ("city_name", "dt", "ingested_at")

# A `dt` outside this range overflows a timestamp.
_DT_LIMITS = (-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)

_COLUMN_TYPES = CURRENT_WEATHER | FORECAST_WEATHER

# Read schemas for a `weather` element and for each endpoint's full document.
CONDITION_SCHEMA = "struct<id bigint, main string, description string, icon string>"
_COORD_FIELD = "coord struct<lat double, lon double>"
_METADATA_FIELDS = "ingested_at string, pipeline_city_query string"
_READING_FIELDS = f"""
    dt bigint,
    weather array<{CONDITION_SCHEMA}>,
    main struct<
        temp double, feels_like double, temp_min double, temp_max double,
        pressure bigint, humidity bigint
    >,
    wind struct<speed double, deg bigint, gust double>,
    clouds struct<`all` bigint>
"""
SCHEMAS = {
    CURRENT: f"""
        name string, id bigint, {_COORD_FIELD}, {_READING_FIELDS}, visibility bigint,
        sys struct<country string, sunrise bigint, sunset bigint>,
        {_METADATA_FIELDS}
    """,
    FORECAST: f"""
        city struct<name string, id bigint, country string, {_COORD_FIELD}>,
        list array<struct<
            {_READING_FIELDS}, dt_txt string,
            pop double, rain struct<`3h` double>, snow struct<`3h` double>
        >>,
        {_METADATA_FIELDS}
    """,
}


@dataclass(frozen=True)
class Layout:
    """A mapping from raw columns to JSON paths, plus the fields that must be JSON objects."""

    paths: Mapping[str, str]
    objects: tuple[str, ...]

    def columns(self, source: Column) -> dict[str, Column]:
        """Extract the raw columns from a struct parsed with the matching schema."""
        fields = {
            name: _get_nested_field(source, path) for name, path in self.paths.items()
        }
        return {
            name: parse_iso(field) if _COLUMN_TYPES[name] == "timestamp" else field
            for name, field in fields.items()
        }

    def is_usual(self, source: Column) -> Column:
        """Run a fast check that the columns show no sign of errors the parser silently accepts."""
        columns = self.columns(source)
        required = [
            name for name in (*REQUIRED_COLUMNS, "weather_main") if name in columns
        ]
        checks = [columns[name].isNotNull() for name in required]
        if "dt" in columns:
            checks.append(columns["dt"].between(*_DT_LIMITS))
        string_columns = [
            column
            for name, column in columns.items()
            if _COLUMN_TYPES[name] == "string"
        ]
        return reduce(and_, checks) & are_unambiguous_strings(string_columns)

    def fault(self, source: JsonValue, gives_rows: Column | bool = True) -> Column:
        """Return the `REJECTION_REASONS` index of the highest-priority error, or null if valid.

        If the object produces no rows (`gives_rows` is false), only its structure is validated.
        """
        fields = {name: source[path] for name, path in self.paths.items()}
        shape_errors = [
            source[path.removesuffix("[0]")].is_present() & ~source[path].is_object()
            for path in self.objects
        ]
        missing_fields = [
            ~fields[name].is_filled() for name in REQUIRED_COLUMNS if name in fields
        ]
        type_errors = [
            field.is_filled() & ~field.suits(_COLUMN_TYPES[name])
            for name, field in fields.items()
        ]
        if "dt" in fields:
            type_errors.append(~fields["dt"].number().between(*_DT_LIMITS))
        return (
            F.when(~source.is_object() | reduce(or_, shape_errors), BAD_SHAPE)
            .when(~F.lit(gives_rows), None)
            .when(reduce(or_, missing_fields), MISSING_REQUIRED)
            .when(reduce(or_, type_errors), BAD_TYPE)
        )


def _get_nested_field(source: Column, path: str) -> Column:
    for segment in re.findall(r"\w+", path):
        source = F.get(source, int(segment)) if segment.isdigit() else source[segment]
    return source


_METADATA_PATHS = {
    "ingested_at": "ingested_at",
    "pipeline_city_query": "pipeline_city_query",
}

# Fields shared by observations and forecast intervals.
_READING_PATHS = {
    "dt": "dt",
    "temp": "main.temp",
    "feels_like": "main.feels_like",
    "temp_min": "main.temp_min",
    "temp_max": "main.temp_max",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
    "wind_deg": "wind.deg",
    "wind_gust": "wind.gust",
    "cloudiness": "clouds.all",
    "weather_main": "weather[0].main",
    "weather_desc": "weather[0].description",
}
_READING_OBJECTS = ("main", "wind", "clouds", "weather[0]")

OBSERVATION_LAYOUT = Layout(
    paths={
        "city_name": "name",
        "city_id": "id",
        "lat": "coord.lat",
        "lon": "coord.lon",
        "country": "sys.country",
        **_READING_PATHS,
        "visibility": "visibility",
        "weather_id": "weather[0].id",
        "weather_icon": "weather[0].icon",
        "sunrise": "sys.sunrise",
        "sunset": "sys.sunset",
        **_METADATA_PATHS,
    },
    objects=("coord", "sys", *_READING_OBJECTS),
)

FORECAST_HEADER_LAYOUT = Layout(
    paths={
        "city_name": "city.name",
        "city_id": "city.id",
        "lat": "city.coord.lat",
        "lon": "city.coord.lon",
        "country": "city.country",
        **_METADATA_PATHS,
    },
    objects=("city", "city.coord"),
)

FORECAST_INTERVAL_LAYOUT = Layout(
    paths={
        **_READING_PATHS,
        "dt_txt": "dt_txt",
        "pop": "pop",
        "rain_3h": "rain.3h",
        "snow_3h": "snow.3h",
    },
    objects=(*_READING_OBJECTS, "rain", "snow"),
)
