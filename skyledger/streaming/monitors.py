"""Streaming jobs that maintain small monitoring tables, keyed by 15-minute window or by city.

Spark keeps the aggregates in its state store and emits the ones that changed. Upserting them by
key is idempotent, so a restart neither loses nor duplicates data. Each micro-batch rewrites only
the date partitions or city buckets it affects.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.defaults import FRESHNESS_THRESHOLD_MINUTES
from skyledger.functions.times import elapsed_minutes, instant
from skyledger.ingest.validation import (
    HTTP_ERROR,
    NO_RESPONSE,
    OK,
    with_validation_results,
)
from skyledger.monitoring.health import freshness_status
from skyledger.schemas import ENDPOINTS
from skyledger.sources.tables import VersionedTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import upsert_available_aggregates

CONDITION_COLUMNS = ("country", "temp", "humidity", "wind_speed", "weather_main")
CITY_BUCKETS = 16

_RESPONSE_COUNTS_SCHEMA = """
    endpoint string, window_start timestamp, responses bigint, ok_responses bigint,
    http_errors bigint, unanswered bigint, invalid_responses bigint, window_date date
"""
_LATEST_CONDITIONS_SCHEMA = """
    city_name string, observed_at_utc timestamp, ingested_at timestamp, country string,
    temp double, humidity bigint, wind_speed double, weather_main string, bucket int
"""
_LATEST_TIMES_SCHEMA = (
    "city string, latest_ingestion timestamp, latest_observation timestamp, bucket int"
)


def response_counts_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of response counts by validation result, per endpoint and 15-minute window."""
    return warehouse.mart_table(
        "response_counts", _RESPONSE_COUNTS_SCHEMA, "window_date"
    )


def count_responses(responses: DataFrame, warehouse: Warehouse) -> None:
    """Validate incoming responses and update `response_counts_table`."""
    verdict = F.col("verdict")
    counts_df = (
        with_validation_results(responses.filter(F.col("endpoint").isin(*ENDPOINTS)))
        .groupBy("endpoint", F.window("fetched_at", "15 minutes"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(verdict == OK).alias("ok_responses"),
            F.count_if(verdict == HTTP_ERROR).alias("http_errors"),
            F.count_if(verdict == NO_RESPONSE).alias("unanswered"),
            F.count_if(~verdict.isin(OK, HTTP_ERROR, NO_RESPONSE)).alias(
                "invalid_responses"
            ),
        )
        .withColumn("window_start", F.col("window.start"))
        .withColumn("window_date", F.to_date("window_start"))
    )
    table = response_counts_table(warehouse)
    upsert_available_aggregates(
        counts_df, warehouse, table, ["endpoint", "window_start"]
    )


def latest_conditions_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table holding the latest observation for each city."""
    return warehouse.mart_table(
        "latest_conditions", _LATEST_CONDITIONS_SCHEMA, "bucket"
    )


def track_conditions(observations: DataFrame, warehouse: Warehouse) -> None:
    """Update `latest_conditions_table`. Late data never overwrites a newer observation."""
    observation = F.struct(
        F.timestamp_seconds("dt").alias("observed_at_utc"),
        "ingested_at",
        *CONDITION_COLUMNS
    )
    latest_df = observations.groupBy("city_name").agg(
        F.max(observation).alias("latest")
    )
    bucketed_df = latest_df.select("city_name", "latest.*", _bucket("city_name"))
    upsert_available_aggregates(
        bucketed_df, warehouse, latest_conditions_table(warehouse), ["city_name"]
    )


def latest_times_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of latest ingestion and observation times, keyed by registry city name."""
    return warehouse.mart_table("latest_city_times", _LATEST_TIMES_SCHEMA, "bucket")


def track_times(observations: DataFrame, warehouse: Warehouse) -> None:
    """Update `latest_times_table`."""
    latest_df = observations.groupBy(
        F.coalesce("pipeline_city_query", "city_name").alias("city")
    ).agg(
        F.max("ingested_at").alias("latest_ingestion"),
        F.timestamp_seconds(F.max("dt")).alias("latest_observation"),
    )
    bucketed_df = latest_df.select("*", _bucket("city"))
    upsert_available_aggregates(
        bucketed_df, warehouse, latest_times_table(warehouse), ["city"]
    )


def check_city_freshness(
    registry: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    threshold_minutes: int = FRESHNESS_THRESHOLD_MINUTES,
) -> DataFrame:
    """Check each registered city's freshness in `latest_times_table`. Cities with no data fail."""
    age_minutes = elapsed_minutes("latest_ingestion", instant(as_of))
    return (
        registry.select(F.col("name").alias("city"))
        .join(latest_times_table(warehouse).read().drop("bucket"), "city", "left")
        .withColumns(
            {
                "minutes_ago": age_minutes,
                "status": freshness_status(age_minutes, threshold_minutes),
            }
        )
    )


def _bucket(city_column: str) -> Column:
    return F.pmod(F.hash(city_column), F.lit(CITY_BUCKETS)).alias("bucket")
