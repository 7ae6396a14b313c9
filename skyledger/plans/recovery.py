"""Recover missing warehouse data from the lake, the raw tables or an archive."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.models.published import DAILY, MART, PUBLISHED_MODELS
from skyledger.models.staging import stage_current
from skyledger.monitoring.health import get_check_dates
from skyledger.monitoring.lag import check_lag
from skyledger.monitoring.quality import run_suite
from skyledger.operators.frames import union_with_label
from skyledger.operators.latest import get_latest_fetches
from skyledger.plans.build import build_daily_mart, build_models, compute_table_stats
from skyledger.plans.load import load_and_count, load_documents
from skyledger.schemas import CURRENT, ENDPOINTS
from skyledger.session import materialize
from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import RAW_DATE, Warehouse, with_raw_date

log = logging.getLogger(__name__)


def rebuild(lake: Lake, warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Load the whole lake into an empty warehouse, build all models and run the data tests.

    Returns the size and failed test count of each raw table and model. Raises `FileExistsError`
    if the warehouse already has raw rows, since they may be the only copy.
    """
    raw_tables = [warehouse.raw(endpoint) for endpoint in ENDPOINTS]
    for table in raw_tables:
        if table.history or table.loads():
            raise FileExistsError(
                f"{table.location.uri} has rows; rebuild into a new warehouse"
            )
    load_documents(lake.documents(), warehouse)
    build_models(warehouse, as_of)

    model_dfs = {
        name: model.read(warehouse) for name, model in PUBLISHED_MODELS.items()
    }
    failure_counts_df = (
        run_suite(model_dfs)
        .groupBy(F.col("model").alias("dataset"))
        .agg(F.count_if(~F.col("passed")).alias("failed_tests"))
    )
    stats_df = compute_table_stats(
        "dataset", {table.name: table.read() for table in raw_tables} | model_dfs
    )
    return stats_df.join(failure_counts_df, "dataset", "left").fillna(
        {"failed_tests": 0}
    )


def repair_unloaded_dates(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Load the lake dates that have no raw observations and refresh the daily mart.

    Returns one row per lake date, with its counts before and after.
    """
    raw_table = warehouse.raw(CURRENT)
    files_df = materialize(lake.discovered().filter(F.col("write_date").isNotNull()))
    raw_by_date = raw_table.read().groupBy(F.to_date("dt_utc").alias("write_date"))
    date_counts_df = materialize(
        files_df.groupBy("write_date")
        .agg(F.count("*").alias("files_found"))
        .join(raw_by_date.agg(F.count("*").alias("rows_before")), "write_date", "left")
        .fillna(0)
        .withColumn("repaired", F.col("rows_before") == 0)
    )
    missing_dates = [
        row.write_date for row in date_counts_df.filter("repaired").collect()
    ]
    log.info("Lake dates without raw observations: %s", sorted(map(str, missing_dates)))

    unloaded_df = files_df.filter(F.col("write_date").isin(missing_dates))
    load_result = load_and_count(lake.with_content(unloaded_df), warehouse)
    build_daily_mart(
        warehouse, stage_current(raw_table.read()), load_result.dates_touched(CURRENT)
    )

    loaded_by_date = load_result.per_date.groupBy("write_date").pivot(
        "endpoint", list(ENDPOINTS)
    )
    mart_by_date = (
        DAILY.table(warehouse).read().groupBy(F.col("weather_date").alias("write_date"))
    )
    return (
        date_counts_df.join(loaded_by_date.sum("rows_loaded"), "write_date", "left")
        .withColumnsRenamed(
            {endpoint: f"{endpoint}_rows_added" for endpoint in ENDPOINTS}
        )
        .join(
            mart_by_date.agg(F.count("*").alias("daily_rows_after")),
            "write_date",
            "left",
        )
        .fillna(0)
    )


def repair_stale_marts(
    warehouse: Warehouse, registry: DataFrame, as_of: datetime
) -> DataFrame:
    """Rebuild the marts if any date lags the raw data. Returns the lag check before and after."""
    check_dates = get_check_dates(as_of)
    before_df = materialize(check_lag(warehouse, registry, check_dates))
    if not before_df.filter(F.col("repair").isNotNull()).isEmpty():
        build_models(warehouse, as_of, MART)
    after_df = materialize(check_lag(warehouse, registry, check_dates))
    return union_with_label("phase", {"before": before_df, "after": after_df})


def backfill(archive_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append archive rows for each city and day that has no observations.

    Hours fetched more than once are deduplicated to the latest fetch. Returns one row per
    backfilled city and day, read from the raw table. Rerunning adds no rows.
    """
    table = warehouse.raw(CURRENT)
    source_df = with_raw_date(archive_df)
    existing_keys_df = table.read_days(table.partitions_of(source_df)).select(
        "city_name", RAW_DATE
    )
    missing_df = get_latest_fetches(source_df).join(
        existing_keys_df.distinct(), existing_keys_df.columns, "left_anti"
    )
    load_id = warehouse.append_raw(CURRENT, missing_df)
    return (
        table.read_load(load_id)
        .groupBy("city_name", F.col(RAW_DATE).alias("weather_date"))
        .agg(
            F.count("*").alias("rows_added"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
