"""Run reporting: per-city outcomes of manual runs and completeness checks for scheduled runs."""

from collections.abc import Sequence
from datetime import datetime
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import listed, collect_sorted
from skyledger.functions.times import format_compact_timestamp, instant
from skyledger.ingest.registry import build_lookup_keys
from skyledger.ingest.validation import (
    HTTP_ERROR,
    NO_RESPONSE,
    OK,
    with_validation_results,
)
from skyledger.operators.coverage import find_missing_keys
from skyledger.operators.frames import row_count
from skyledger.operators.latest import first_per_key
from skyledger.operators.paging import PAGE_SIZE, with_pages
from skyledger.schemas import CURRENT, ENDPOINTS, FORECAST

SCHEDULED = "scheduled"
MANUAL = "manual"

RUN_KEY = "run_started_at"
RUN_ID_PREFIX = "weather_run_"


def get_latest_manual_responses(validated_df: DataFrame) -> DataFrame:
    """Return the latest validated response per manual run, city and endpoint.

    A manual run stops at a city's first failure, so a forecast keeps its storage key only if the
    city's current weather passed validation.
    """
    latest_df = first_per_key(
        validated_df.filter(F.col("city").isNotNull()),
        [RUN_KEY, "city", "endpoint"],
        [F.desc("fetched_at"), F.desc("response_id")],
    )
    current_passed = F.bool_or(
        (F.col("endpoint") == CURRENT) & (F.col("verdict") == OK)
    )
    storage_key = F.when(
        current_passed.over(Window.partitionBy(RUN_KEY, "city")), F.col("storage_key")
    )
    return latest_df.withColumn("storage_key", storage_key)


def compute_city_outcomes(latest_df: DataFrame) -> DataFrame:
    """Return the status, storage keys and first error per run and city.

    `latest_df` is the output of `get_latest_manual_responses`.
    """
    verdict = F.col("verdict")
    message = (
        F.when(verdict.isin(OK, NO_RESPONSE), verdict)
        .when(
            verdict == HTTP_ERROR,
            F.format_string("HTTP %d: %s", "http_status", verdict),
        )
        .otherwise(F.concat(F.lit("Validation failed: "), verdict))
    )

    def endpoint_value(endpoint: str, value: Column) -> Column:
        return F.max(F.when(F.col("endpoint") == endpoint, value))

    def endpoint_error(endpoint: str) -> Column:
        return F.nullif(
            F.coalesce(endpoint_value(endpoint, message), F.lit(NO_RESPONSE)), F.lit(OK)
        )

    error = F.coalesce(endpoint_error(CURRENT), endpoint_error(FORECAST))
    return latest_df.groupBy(RUN_KEY, "city").agg(
        F.when(error.isNull(), "success").otherwise("error").alias("status"),
        endpoint_value(CURRENT, F.col("storage_key")).alias("current_key"),
        endpoint_value(FORECAST, F.col("storage_key")).alias("forecast_key"),
        error.alias("error"),
    )


def summarise_runs(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_city_outcomes` to one row per run.

    A manual run fails only if every city failed.
    """
    is_failed = F.col("status") == "error"
    completion_times = responses.groupBy(RUN_KEY).agg(
        F.max("fetched_at").alias("completed_at")
    )
    counts = outcomes.groupBy(RUN_KEY).agg(
        F.count("*").alias("total_cities"),
        F.count_if(~is_failed).alias("succeeded"),
        F.count_if(is_failed).alias("failed"),
        listed(collect_sorted(F.when(is_failed, F.col("city")))).alias("failed_cities"),
        F.bool_and(is_failed).alias("run_failed"),
    )
    run_id = F.concat(F.lit(RUN_ID_PREFIX), format_compact_timestamp(RUN_KEY))
    return completion_times.select(
        RUN_KEY, run_id.alias("run_id"), "completed_at"
    ).join(counts, RUN_KEY)


def build_run_records(
    summaries: DataFrame, outcomes: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Combine each run's counts with its nested per-city `results`, paginated by `page_size`."""
    results = (
        with_pages(outcomes, [RUN_KEY], "city", page_size)
        .groupBy(RUN_KEY, "page", "pages")
        .agg(collect_sorted(F.struct(*outcomes.drop(RUN_KEY).columns)).alias("results"))
    )
    return results.join(summaries.drop("failed_cities"), RUN_KEY)


def check_completeness(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Report per run and endpoint whether any registry cities lack a valid response, and which."""
    group_keys = [RUN_KEY, "endpoint"]
    runs = responses.select(RUN_KEY).distinct()
    run_endpoints = runs.withColumn("endpoint", F.explode(F.lit(list(ENDPOINTS))))
    valid_df = with_validation_results(responses).filter(F.col("verdict") == OK)
    missing_df = (
        find_missing_keys(
            build_lookup_keys(registry), run_endpoints, valid_df, "lookup_key"
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("missing_count"), collect_sorted("city").alias("names"))
    )
    is_failed = F.col("missing_count") > 0
    failure_count = F.count_if(is_failed).over(Window.partitionBy(RUN_KEY))
    return (
        run_endpoints.join(missing_df, group_keys, "left")
        .fillna({"missing_count": 0})
        .select(
            *group_keys,
            (row_count(registry) - F.col("missing_count")).alias("succeeded"),
            "missing_count",
            listed(F.col("names")).alias("missing_cities"),
            is_failed.alias("endpoint_failed"),
            (failure_count == 0).alias("gate_passed"),
            (is_failed & ((F.col("endpoint") == CURRENT) | (failure_count == 1))).alias(
                "reported"
            ),
        )
    )


def find_missing_responses(
    validated_df: DataFrame, registry: DataFrame, run_times: Sequence[datetime] = ()
) -> DataFrame:
    """Return registry cities with no valid response per run and endpoint, with their last attempt.

    If given, `run_times` selects the runs to report, including any with no responses at all.
    """
    runs = validated_df.select(RUN_KEY).distinct()
    if run_times:
        runs = registry.sparkSession.tvf.explode(
            F.array(*map(instant, run_times))
        ).toDF(RUN_KEY)
    run_endpoints = runs.withColumn("endpoint", F.explode(F.lit(list(ENDPOINTS))))
    is_valid = F.col("verdict") == OK
    cities = registry.select(F.col("name").alias("city"))
    missing_df = find_missing_keys(
        cities,
        run_endpoints,
        validated_df.filter(is_valid).dropna(subset="city"),
        "city",
    )
    join_keys = [*run_endpoints.columns, "city"]
    last_attempt = F.max(
        F.struct("fetched_at", "response_id", "verdict", "http_status")
    ).alias("last")
    attempts = (
        validated_df.filter(~is_valid)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("attempts"), last_attempt)
    )
    return missing_df.join(attempts, join_keys, "left").select(
        *join_keys,
        F.zeroifnull("attempts").alias("attempts"),
        F.coalesce("last.verdict", F.lit("not_requested")).alias("verdict"),
        "last.http_status",
        F.col("last.fetched_at").alias("last_attempt_at"),
    )


def evaluate_runs(validated_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each run's total and failed city counts, and whether the run failed.

    A scheduled run covers the whole registry and fails if any city failed. A manual run covers
    the cities it requested and fails only if all of them failed.
    """
    run_keys = ["run_kind", RUN_KEY]
    is_manual = F.col("run_kind") == MANUAL
    endpoint_checks = [
        F.bool_or((F.col("endpoint") == endpoint) & F.col("storage_key").isNotNull())
        for endpoint in ENDPOINTS
    ]
    responses = validated_df.filter(F.col("run_kind") == SCHEDULED).unionByName(
        get_latest_manual_responses(validated_df.filter(is_manual))
    )
    runs = (
        responses.groupBy(*run_keys, "city")
        .agg(F.least(*endpoint_checks).alias("succeeded"))
        .groupBy(*run_keys)
        .agg(F.count("city").alias("asked"), F.count_if("succeeded").alias("succeeded"))
    )
    city_count = F.when(is_manual, F.col("asked")).otherwise(row_count(registry))
    failure_count = F.col("cities") - F.col("succeeded")
    run_failed = F.when(is_manual, F.col("succeeded") == 0).otherwise(failure_count > 0)
    return runs.withColumn("cities", city_count).select(
        *run_keys,
        "cities",
        failure_count.alias("failed_cities"),
        run_failed.alias("run_failed"),
    )


def summarise_api_usage(responses: DataFrame) -> DataFrame:
    """Count the requests made against the API quota per date, run kind and endpoint.

    A request is a repeat if its run already made the same request on that date.
    """
    group_keys = ["fetch_date", "run_kind", "endpoint"]
    status = F.col("http_status")
    request_counts = (
        responses.withColumn("fetch_date", F.to_date("fetched_at"))
        .groupBy(*group_keys, RUN_KEY, "lookup_key")
        .agg(
            F.count("*").alias("requests"),
            (F.count("*") - 1).alias("repeats"),
            F.count_if(status == HTTPStatus.TOO_MANY_REQUESTS.value).alias(
                "rate_limited"
            ),
            F.count_if(status == HTTPStatus.UNAUTHORIZED.value).alias("unauthorised"),
        )
    )
    count_columns = request_counts.drop(*group_keys, RUN_KEY, "lookup_key").columns
    return request_counts.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
