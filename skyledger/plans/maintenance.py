"""Maintenance jobs: deduplicating upserts, incremental mart refresh and lake compaction."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import paths
from skyledger.functions.times import instant
from skyledger.ingest.discovery import (
    filter_lake_documents,
    deduplicate_documents,
    find_duplicate_paths,
)
from skyledger.models.marts import DAILY_KEY
from skyledger.models.published import DAILY
from skyledger.operators.frames import union_with_label
from skyledger.operators.latest import first_per_key, get_latest_fetches
from skyledger.operators.skew import split_hot_keys, anti_join
from skyledger.plans.build import build_daily_mart
from skyledger.schemas import FETCH_KEY, RAW_COLUMNS, READING_KEY, parse_columns
from skyledger.session import materialize
from skyledger.sources.lake import Lake
from skyledger.sources.tables import AppendOnlyTable, VersionedTable
from skyledger.sources.warehouse import RAW_DATE, Warehouse, with_raw_date

_COMPACTED_LAKE_SCHEMA = "source_path string, storage_key string, endpoint string, write_date date, content binary"


def latest_records_table(warehouse: Warehouse, endpoint: str) -> VersionedTable:
    """Return the table holding an endpoint's most recently fetched raw row per city and `dt`."""
    return VersionedTable(
        warehouse.raw_location(f"newest_{endpoint}_weather"),
        RAW_COLUMNS[endpoint] | {RAW_DATE: "date"},
        partition_by=(RAW_DATE,),
        sort_by=READING_KEY,
    )


def upsert_latest_records(
    table: VersionedTable, incoming_df: DataFrame, *tie_breakers: str
) -> DataFrame:
    """Upsert raw rows into a `latest_records_table`, replacing only rows that were fetched earlier.

    Only date partitions with changes are rewritten, so repeating an upsert writes nothing.
    Returns the changed keys with their `action`, `inserted` or `updated`.
    """
    merge_keys = list(READING_KEY)
    source_df = with_raw_date(
        get_latest_fetches(incoming_df, *tie_breakers)
    ).selectExpr(*table.columns)
    if not table.exists():
        table.replace(source_df)
        return table.read().select(*merge_keys, F.lit("inserted").alias("action"))

    source_df = materialize(source_df)
    stored_at = F.col("stored_at")
    target_df = table.read_partitions(table.partitions_of(source_df))
    action = F.when(stored_at.isNull(), "inserted").otherwise("updated")
    changes_df = materialize(
        source_df.join(
            target_df.select(*merge_keys, F.col("ingested_at").alias("stored_at")),
            merge_keys,
            "left",
        )
        .filter(stored_at.isNull() | (F.col("ingested_at") > stored_at))
        .select(*merge_keys, RAW_DATE, action.alias("action"))
    )
    changed_dates = table.partitions_of(changes_df)
    if changed_dates:
        candidates_df = source_df.filter(F.col(RAW_DATE).isin(changed_dates)).dropna(
            subset=merge_keys
        )
        table.replace_partitions(
            _select_newer_records(table.read_partitions(changed_dates), candidates_df),
            gather=False,
        )
    return changes_df.drop(RAW_DATE)


def _select_newer_records(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the newer row per key, using one shuffle to both co-locate keys and cluster by date.

    Ties keep the target row, unless its `ingested_at` is null.
    """
    partition_keys = (RAW_DATE, *READING_KEY)
    target_df = target_df.withColumn("loses_tie", F.isnull("ingested_at"))
    source_df = source_df.withColumn("loses_tie", F.isnotnull("ingested_at"))
    union_df = target_df.unionByName(source_df).repartitionByRange(*partition_keys)
    return first_per_key(
        union_df, partition_keys, [F.desc("ingested_at"), "loses_tie"]
    ).drop("loses_tie")


def count_distinct_fetches(raw_df: DataFrame) -> DataFrame:
    """Count the distinct non-null `ingested_at` values per city and `dt` as `fetch_count`.

    The count shares the shuffle and sort that a join on that key already needs. Hot keys are
    pre-aggregated across many tasks, so each enters that shuffle as a single row.
    """
    regular_df, hot_df = split_hot_keys(raw_df.select(*FETCH_KEY), READING_KEY)
    hot_counts_df = hot_df.groupBy(*READING_KEY).agg(
        F.count_distinct("ingested_at").alias("counted")
    )
    window = Window.partitionBy(*READING_KEY).orderBy("ingested_at")
    has_null = F.first("ingested_at").over(window).isNull()
    running_count = F.dense_rank().over(window) - has_null.cast("bigint")
    is_last = F.lead(F.lit(True)).over(window).isNull()
    return (
        regular_df.unionByName(hot_counts_df, allowMissingColumns=True)
        .withColumns(
            {"fetch_count": F.coalesce("counted", running_count), "is_last": is_last}
        )
        .filter("is_last")
        .select(*READING_KEY, "fetch_count")
    )


def refresh_daily_mart(
    warehouse: Warehouse, staged_df: DataFrame, since: datetime
) -> DataFrame:
    """Rebuild the daily mart partitions that have observations ingested at or after `since`.

    A late-arriving row refreshes its observation date, however old. Returns the rows of the
    refreshed partitions, each with its `previous_snapshot_count`.
    """
    mart = DAILY.table(warehouse)
    new_rows_df = staged_df.filter(F.col("ingested_at") >= instant(since))
    changed_dates = mart.partitions_of(
        new_rows_df.withColumnRenamed("observed_date", "weather_date")
    )
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = F.struct(*DAILY_KEY).alias("group")
    previous_count = F.col("snapshot_count").alias("previous_snapshot_count")
    before_df = materialize(
        mart.read_partitions(changed_dates).select(join_key, previous_count)
    )
    build_daily_mart(warehouse, staged_df, changed_dates)
    after_df = mart.read_partitions(changed_dates).select("*", join_key)
    return (
        after_df.join(before_df, "group", "left")
        .drop("group")
        .fillna({"previous_snapshot_count": 0})
    )


class CompactedLake(AppendOnlyTable):
    """Compacted lake with many documents per file, partitioned by endpoint and write date."""

    def sources(self) -> DataFrame:
        """Return the source paths of all compacted files, with the same metadata as lake paths."""
        return filter_lake_documents(
            super().read().select(F.col("source_path").alias("file_path"))
        )

    def read(self) -> DataFrame:
        """Read deduplicated documents. A later copy from a higher-priority root supersedes a legacy one."""
        return anti_join(
            super().read(), find_duplicate_paths(self.sources()).toDF("source_path")
        )


def get_compacted_lake(warehouse: Warehouse) -> CompactedLake:
    """Return the warehouse's compacted lake table."""
    return CompactedLake(
        warehouse.raw_location("lake_documents"),
        parse_columns(_COMPACTED_LAKE_SCHEMA),
        partition_by=("endpoint", "write_date"),
        sort_by=("storage_key",),
    )


def compact_lake(lake: Lake, warehouse: Warehouse) -> CompactedLake:
    """Append the raw bytes of discovered documents, valid or not, that aren't compacted yet.

    As in a load, files are deduplicated by endpoint and name, keeping the highest-priority root.
    The source lake is not modified.
    """
    table = get_compacted_lake(warehouse)
    if table.exists():
        compacted_df = table.sources()
        new_files_df = lake.discovered().join(compacted_df, "file_path", "left_anti")
        union_df = union_with_label(
            "state", {"new": new_files_df, "packed": compacted_df}, fill_missing=True
        )
        documents_df = lake.with_content(
            materialize(deduplicate_documents(union_df).filter("state = 'new'"))
        )
    else:
        documents_df = lake.documents()
    storage_key = paths.rebase_to_main_root(F.col("file_path"), F.col("root"))
    table.append(
        documents_df.withColumns(
            {"source_path": F.col("file_path"), "storage_key": storage_key}
        )
    )
    return table
