"""Validation rules a response must pass to be landed. The first failing rule sets the verdict."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.strict_json import (
    MAX_DEPTH,
    TOO_DEEP,
    JsonValue,
    ParsedJson,
    is_object,
    once,
    parse,
)
from skyledger.functions.text import SEPARATOR
from skyledger.operators.frames import evaluate_once
from skyledger.operators.skew import repartition_if_small
from skyledger.schemas import CURRENT, ENDPOINTS, FORECAST

OK = "ok"
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"

# The top-level keys that each endpoint's document must have, in the order they are reported.
REQUIRED_KEYS = {
    CURRENT: ("coord", "dt", "main", "name", "weather", "wind"),
    FORECAST: ("city", "list"),
}

# Inclusive bounds for physically plausible readings, in degrees Celsius and percent.
TEMPERATURE_LIMITS = (-90, 60)
HUMIDITY_LIMITS = (0, 100)

_ALL_REQUIRED_KEYS = [key for keys in REQUIRED_KEYS.values() for key in keys]
_VARIANT_BODY_SCHEMA = ", ".join(f"{key} variant" for key in _ALL_REQUIRED_KEYS)
_MINIMAL_FORECAST_SCHEMA = (
    "city struct<>, list array<struct<main struct<>, dt_txt string>>"
)


def with_validation_results(responses: DataFrame) -> DataFrame:
    """Add `verdict`, `absent_keys` and `interval_count` to batch or streaming responses.

    Valid forecasts make up most of the data, so they take a fast path with a minimal schema that
    skips their readings. Only the remaining bodies are fully parsed.
    """
    steps, result_columns = _build_validation_expressions()
    df = repartition_if_small(responses, "response_id")
    for name, step in steps.items():
        df = evaluate_once(df, **{name: step})
    return df.select(*responses.columns, *result_columns)


@cache
def _build_validation_expressions() -> tuple[dict[str, Column], list[Column]]:
    """Build the ordered validation steps and the result columns.

    Cached because the expressions are large and every run needs them.
    """
    status = F.col("http_status")
    body = F.col("body")
    endpoint = F.col("endpoint")
    is_http_ok = status < 400
    is_forecast = endpoint == FORECAST
    fast_path_count = F.col("_usual_intervals")
    verdict = F.col("verdict")
    parsed = ParsedJson(F.col("_parsed"))
    document = parsed.document()

    missing_keys = F.when(
        is_forecast, _find_missing_keys(document, FORECAST)
    ).otherwise(_find_missing_keys(document, CURRENT))
    first_failure = (
        F.when(fast_path_count.isNotNull(), OK)
        .when(~endpoint.isin(*ENDPOINTS), "unknown_endpoint")
        .when(status.isNull(), NO_RESPONSE)
        .when(~is_http_ok, HTTP_ERROR)
        .when(~parsed.fits(), F.when(is_object(body), TOO_DEEP).otherwise("bad_json"))
        .when(missing_keys != "", "missing_keys")
        .when(is_forecast, _validate_forecast(document))
        .otherwise(_validate_current(document))
    )
    full_parse_count = F.array_size(JsonValue(document["list"]).entries())
    interval_count = F.coalesce(fast_path_count, full_parse_count).cast("bigint")

    fast_path = once(parse(body, _MINIMAL_FORECAST_SCHEMA), _fast_path_interval_count)
    # Variant parsing is recursive, so check that the nesting depth is safe first.
    is_shallow = (F.octet_length(body) < 2 * MAX_DEPTH) | is_object(
        body, copying=_ALL_REQUIRED_KEYS
    )
    full_parse = F.when(is_shallow, parse(body, _VARIANT_BODY_SCHEMA))
    steps = {
        "_usual_intervals": F.when(is_http_ok & is_forecast, fast_path),
        "_parsed": F.when(is_http_ok & fast_path_count.isNull(), full_parse),
        "verdict": first_failure,
    }
    return steps, [
        verdict,
        F.when(verdict == "missing_keys", missing_keys).alias("absent_keys"),
        F.when(is_forecast & verdict.isin(OK, "bad_interval"), interval_count).alias(
            "interval_count"
        ),
    ]


def _fast_path_interval_count(skimmed: Column) -> Column:
    parsed = ParsedJson(skimmed)
    document = parsed.document()
    first_interval = F.get(document["list"], 0)
    is_complete = (
        first_interval["main"].isNotNull() & first_interval["dt_txt"].isNotNull()
    )
    return F.when(
        parsed.fits() & document["city"].isNotNull() & is_complete,
        F.size(document["list"]),
    )


def _find_missing_keys(document: Column, endpoint: str) -> Column:
    missing_keys = [
        F.when(document[key].isNull(), key) for key in REQUIRED_KEYS[endpoint]
    ]
    return F.concat_ws(SEPARATOR, *missing_keys)


def _validate_current(document: Column) -> Column:
    def is_out_of_range(reading: str, limits: tuple[int, int]) -> Column:
        value = JsonValue(document["main"])[reading].number()
        return ~value.between(*limits).eqNullSafe(True)

    return (
        F.when(~JsonValue(document["weather"])[0].is_present(), "bad_weather")
        .when(is_out_of_range("temp", TEMPERATURE_LIMITS), "bad_temperature")
        .when(is_out_of_range("humidity", HUMIDITY_LIMITS), "bad_humidity")
        .otherwise(OK)
    )


def _validate_forecast(document: Column) -> Column:
    first_interval = JsonValue(document["list"])[0]
    return (
        F.when(~first_interval.is_present(), "empty_list")
        .when(
            ~(
                first_interval["main"].is_present()
                & first_interval["dt_txt"].is_present()
            ),
            "bad_interval",
        )
        .otherwise(OK)
    )
