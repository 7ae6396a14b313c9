"""Read-only queries over a dataset's API responses and lake files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.ingest import discovery, extraction, runs
from skyledger.ingest.profile import profile_fields
from skyledger.ingest.registry import describe_cities
from skyledger.ingest.validation import with_validation_results
from skyledger.schemas import CURRENT, ENDPOINTS, FORECAST
from skyledger.sources.dataset import read_table


def city_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's API name, lookup key, slugs and count of others with the same API name."""
    return describe_cities(read_table(spark, data_dir, "city_registry"))


def validate_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each current-weather response."""
    responses = read_table(spark, data_dir, "api_responses").filter(
        F.col("endpoint") == CURRENT
    )
    return with_validation_results(responses).select(
        "response_id", "verdict", "absent_keys"
    )


def validate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and interval count for each forecast response."""
    responses = read_table(spark, data_dir, "api_responses").filter(
        F.col("endpoint") == FORECAST
    )
    return with_validation_results(responses).select(
        "response_id", "verdict", "absent_keys", "interval_count"
    )


def refused_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected responses with their verdict and, if registered, their city."""
    responses = read_table(spark, data_dir, "api_responses")
    supported = responses.filter(F.col("endpoint").isin(*ENDPOINTS))
    assessed = extraction.assess(
        supported, read_table(spark, data_dir, "city_registry"), store=False
    )
    return extraction.refusals(assessed).select(
        "response_id",
        runs.RUN_KEY,
        "endpoint",
        "lookup_key",
        "city",
        "verdict",
        "http_status",
    )


def request_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily API quota usage and the number of requests the API rejected."""
    return runs.summarise_api_usage(read_table(spark, data_dir, "api_responses"))


def completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each scheduled run covered every registered city, and list any it missed."""
    responses = read_table(spark, data_dir, "api_responses")
    scheduled = responses.filter(F.col("run_kind") == runs.SCHEDULED)
    registry = read_table(spark, data_dir, "city_registry")
    return runs.check_completeness(scheduled, registry)


def failure_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag failed runs: a scheduled run fails if any city fails, a manual run only if all do."""
    registry = read_table(spark, data_dir, "city_registry")
    responses = read_table(spark, data_dir, "api_responses")
    return runs.evaluate_runs(extraction.assess(responses, registry), registry)


def lake_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files to load from the three lake roots, deduplicated by endpoint and file name."""
    return discovery.build_discovery_report(read_table(spark, data_dir, "lake_files"))


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lake files by city, date and endpoint for the local and bucket backends."""
    return discovery.inventory(read_table(spark, data_dir, "lake_listing"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field and JSON type in API responses, with counts and first/last seen times."""
    return profile_fields(read_table(spark, data_dir, "api_responses"))
