"""Parse lake documents into raw rows, or reject them with a reason.

Each document is validated within its own row, so no shuffle is needed and one invalid forecast
interval rejects the whole file before it is exploded. Most documents pass a fast schema check;
only the rest are parsed again and validated field by field.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.strict_json import (
    JsonValue,
    ParsedJson,
    is_object,
    once,
    parse,
)
from skyledger.ingest.layouts import (
    BAD_JSON,
    BAD_SHAPE,
    CONDITION_SCHEMA,
    FORECAST_HEADER_LAYOUT,
    FORECAST_INTERVAL_LAYOUT,
    OBSERVATION_LAYOUT,
    REJECTION_REASONS,
    SCHEMAS,
    UNREADABLE,
)
from skyledger.operators.frames import evaluate_once
from skyledger.schemas import CURRENT, ENDPOINTS, FORECAST, RAW_COLUMNS

ALL_RAW_COLUMNS = tuple(RAW_COLUMNS[CURRENT] | RAW_COLUMNS[FORECAST])


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse and validate files with `file_path`, `endpoint` and string or binary `content` columns.

    Returns one row per file. Valid files have a null `reason` and their parsed document in the
    column named after their endpoint. Only rejected files keep their binary `content`.
    """
    files = files.withColumn("content", F.col("content").cast("string"))
    endpoint = F.col("endpoint")
    content = F.col("content")
    parsed = {
        name: F.when(endpoint == name, parse(content, SCHEMAS[name]))
        for name in ENDPOINTS
    }
    validated = evaluate_once(
        evaluate_once(files, **parsed), reason=_rejection_reason()
    )
    is_valid = F.col("reason").isNull()
    return validated.select(
        *files.drop("content").columns,
        "reason",
        F.when(~is_valid, content.cast("binary")).alias("content"),
        *[
            F.when(is_valid & (endpoint == name), _parse_document(name)).alias(name)
            for name in ENDPOINTS
        ],
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files rejected by `parse_documents`, with their reason and original content."""
    rejected = parsed.filter(F.col("reason").isNotNull())
    return rejected.select("file_path", "endpoint", "reason", "content")


def raw_rows(parsed: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's raw rows with their `file_path` and position in the file (`place`)."""
    valid_files = parsed.filter(
        (F.col("endpoint") == endpoint) & F.col("reason").isNull()
    )
    if endpoint == CURRENT:
        rows = valid_files.withColumns({"place": F.lit(0), **_raw_columns(CURRENT)})
    else:
        rows = (
            valid_files.withColumns(_raw_columns(FORECAST))
            .select(
                "*", F.posexplode(F.col(FORECAST)["list"]).alias("place", "interval")
            )
            .withColumns(_raw_columns("interval"))
        )
    with_timestamp = rows.withColumn("dt_utc", F.timestamp_seconds("dt"))
    return with_timestamp.selectExpr(*RAW_COLUMNS[endpoint], "file_path", "place")


def explode_raw_rows(parsed: DataFrame, max_intervals: int | None = None) -> DataFrame:
    """Explode files into raw rows, adding `place` and `ALL_RAW_COLUMNS` to the file columns.

    If `max_intervals` is set, only that many leading intervals of each forecast are kept.
    A rejected file produces one row with null raw columns.
    """
    current = _raw_columns(CURRENT)
    forecast = _raw_columns(FORECAST) | _raw_columns("interval")
    shared_names = [name for name in current if name in forecast]
    shared = {name: F.coalesce(current[name], forecast[name]) for name in shared_names}
    intervals = F.col(FORECAST)["list"]
    exploded = F.posexplode_outer(
        F.slice(intervals, 1, max_intervals) if max_intervals else intervals
    )
    return (
        parsed.filter((F.size(row_times()) > 0) | F.col("reason").isNotNull())
        .select("*", exploded.alias("place", "interval"))
        .fillna({"place": 0})
        .withColumns(current | forecast | shared)
        .withColumn("dt_utc", F.timestamp_seconds("dt"))
    )


def row_times() -> Column:
    """Return the `dt` values of a file from `parse_documents`, or an empty array if rejected."""
    return F.coalesce(
        F.col(FORECAST)["list"]["dt"], F.array_compact(F.array(F.col(CURRENT)["dt"]))
    )


@cache
def _raw_columns(source: str) -> dict[str, Column]:
    layouts = {
        CURRENT: OBSERVATION_LAYOUT,
        FORECAST: FORECAST_HEADER_LAYOUT,
        "interval": FORECAST_INTERVAL_LAYOUT,
    }
    return layouts[source].columns(F.col(source))


@cache
def _rejection_reason() -> Column:
    """Build the rejection reason expression, cached as it is large and used in every micro-batch."""
    content = F.col("content")
    is_current = F.col("endpoint") == CURRENT
    current = ParsedJson(F.col(CURRENT))
    forecast = ParsedJson(F.col(FORECAST))
    passes_fast_check = F.when(
        is_current, current.fits() & OBSERVATION_LAYOUT.is_usual(current.document())
    )
    passes_fast_check = passes_fast_check.otherwise(
        forecast.fits()
        & FORECAST_HEADER_LAYOUT.is_usual(forecast.document())
        & F.forall(forecast.document()["list"], FORECAST_INTERVAL_LAYOUT.is_usual)
    )

    def get_error_code(variant: Column) -> Column:
        document = JsonValue(variant)
        return (
            F.when(variant.isNull(), UNREADABLE)
            .when(is_current, OBSERVATION_LAYOUT.fault(document))
            .otherwise(_forecast_rejection_reason(document))
        )

    # The parser treats a null object as missing, so any null requires field-by-field validation.
    error_code = (
        F.when(passes_fast_check & ~content.rlike("null"), None)
        .when(~is_object(content), BAD_JSON)
        .otherwise(once(F.try_parse_json(content), get_error_code))
    )
    return F.get(F.lit(list(REJECTION_REASONS)), error_code)


def _forecast_rejection_reason(document: JsonValue) -> Column:
    intervals = document["list"]
    error_codes = F.transform(
        intervals.entries(), lambda x: FORECAST_INTERVAL_LAYOUT.fault(JsonValue(x))
    )
    return F.least(
        FORECAST_HEADER_LAYOUT.fault(document, gives_rows=intervals[0].is_present()),
        F.when(intervals.is_present() & intervals.entries().isNull(), BAD_SHAPE),
        F.array_min(error_codes),
    )


@cache
def _parse_document(endpoint: str) -> Column:
    """Return a valid document as a struct with its endpoint's schema.

    Only the first `weather` element is used, but a schema mismatch in a later one fails the parse.
    Such documents are parsed again with the `weather` elements read as strings.
    """

    def with_first_condition(reading: Column) -> Column:
        condition = F.from_json(F.get(reading["weather"], 0), CONDITION_SCHEMA)
        return reading.withField("weather", F.array(condition))

    def parse_conditions(document: Column) -> Column:
        if endpoint == CURRENT:
            return with_first_condition(document)
        return document.withField(
            "list", F.transform(document["list"], with_first_condition)
        )

    parsed = ParsedJson(F.col(endpoint))
    lenient = F.from_json(
        "content", SCHEMAS[endpoint].replace(CONDITION_SCHEMA, "string")
    )
    strict = parsed.document().dropFields("_seal")
    return F.when(parsed.fits(), strict).otherwise(once(lenient, parse_conditions))
