"""Queries that replay a dataset's history through the streaming jobs.

The history is replayed in several batches, and the job stops and restarts from its checkpoint
between them. Each result comes from the final state of the job's output table.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.defaults import DEFAULT_AS_OF
from skyledger.models.published import DAILY
from skyledger.operators.frames import union_with_label
from skyledger.operators.skew import repartition_if_small
from skyledger.schemas import ENDPOINTS, FETCH_KEY
from skyledger.sources.dataset import read_table
from skyledger.sources.warehouse import RAW_DATE, Warehouse
from skyledger.streaming import loading, monitors, summaries
from skyledger.streaming.runner import replay


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lake files into both raw tables exactly once and summarise each by city and date."""
    files = read_table(spark, data_dir, "lake_files")
    warehouse = _replay_history(loading.ingest_files, files, arrived_at="modified_at")
    columns = ("city_name", RAW_DATE, "temp", "ingested_at")
    raw_by_endpoint = {
        name: warehouse.raw(name).read().select(*columns) for name in ENDPOINTS
    }
    return (
        union_with_label("endpoint", raw_by_endpoint)
        .groupBy("endpoint", "city_name", RAW_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def stream_lake_to_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream lake files through to the models and return the daily mart after the last batch."""
    files = read_table(spark, data_dir, "lake_files")
    job = partial(loading.ingest_files, as_of=as_of)
    return DAILY.table(_replay_history(job, files, arrived_at="modified_at")).read()


def stream_observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw observation stream by `FETCH_KEY`, however late the duplicates arrive."""
    warehouse = _replay_history(
        loading.deduplicate, read_table(spark, data_dir, "current_weather")
    )
    return loading.deduplicated_table(warehouse).read().drop(RAW_DATE)


def stream_response_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed responses per endpoint and 15-minute window as they arrive."""
    responses = repartition_if_small(
        read_table(spark, data_dir, "api_responses"), "response_id"
    )
    warehouse = _replay_history(
        monitors.count_responses, responses, arrived_at="fetched_at"
    )
    return monitors.response_counts_table(warehouse).read().drop("window_date")


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest conditions, maintained from the observation stream."""
    observations = _read_weather_readings(
        spark, data_dir, "current_weather", *monitors.CONDITION_COLUMNS
    )
    warehouse = _replay_history(monitors.track_conditions, observations)
    return monitors.latest_conditions_table(warehouse).read().drop("bucket")


def stream_city_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each registered city's data is fresh, stale or missing."""
    observations = _read_weather_readings(
        spark, data_dir, "current_weather", "pipeline_city_query"
    )
    warehouse = _replay_history(monitors.track_times, observations)
    return monitors.check_city_freshness(
        read_table(spark, data_dir, "city_registry"), warehouse, as_of
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally summarise observations by city and date, including late data."""
    observations = _read_weather_readings(
        spark, data_dir, "current_weather", *summaries.DAILY_METRIC_COLUMNS
    )
    return summaries.read_daily_city_summary(
        _replay_history(summaries.summarise_days, observations)
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the latest forecast for each target time once its observation arrives."""
    warehouse = _replay_history(
        summaries.score_forecasts,
        _read_weather_readings(spark, data_dir, "forecast_weather", "temp"),
        _read_weather_readings(spark, data_dir, "current_weather", "temp"),
    )
    return summaries.forecast_errors_table(warehouse).read().drop("forecast_date")


def _read_weather_readings(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, table).select(*FETCH_KEY, *columns)


def _replay_history(
    job: Callable[..., None], *history: DataFrame, arrived_at: str = "ingested_at"
) -> Warehouse:
    warehouse = Warehouse.scratch(history[0].sparkSession, "stream")
    replay(history, arrived_at, partial(job, warehouse=warehouse))
    return warehouse
