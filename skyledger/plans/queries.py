"""Entry points that run each job against a dataset.

The dataset is never modified: each job writes to a new lake or warehouse in the shared directory
and reads its result back from there.
"""

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.defaults import DEFAULT_AS_OF, NEW_ROWS_SINCE
from skyledger.functions.times import EPOCH, instant, parse_iso
from skyledger.ingest.discovery import filter_lake_documents
from skyledger.ingest.documents import parse_documents, raw_rows, get_rejected_files
from skyledger.ingest.extraction import assess
from skyledger.ingest.runs import RUN_KEY, SCHEDULED
from skyledger.models.marts import DAILY_KEY
from skyledger.models.published import COMBINED, COMPARISON, DAILY, OUTLOOK
from skyledger.models.staging import stage_current
from skyledger.monitoring.dictionary import write_data_dictionary
from skyledger.operators.frames import create_literal_df, union_with_label
from skyledger.plans import build, extract, gate, load, maintenance, recovery
from skyledger.plans.scheduled import run_backlog
from skyledger.schemas import CURRENT, ENDPOINTS, FORECAST, READING_KEY, parse_columns
from skyledger.session import materialize, workspace
from skyledger.sources.dataset import read_table
from skyledger.sources.lake import CapturedLake, FolderLake
from skyledger.sources.warehouse import RAW_DATE, Warehouse

log = logging.getLogger(__name__)

_RUN_HISTORY_SCHEMA = """
    run_started_at timestamp, files_landed bigint, gate_passed boolean,
    current_rows bigint, forecast_rows bigint,
    daily_rows bigint, comparison_rows bigint, next24h_rows bigint, combined_rows bigint
"""


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduled runs in order from scratch and return table row counts after each."""
    responses, registry = _read_responses_and_registry(spark, data_dir)
    lake = _create_lake(spark)
    warehouse = Warehouse.scratch(spark, "scheduled")
    tables = [warehouse.raw(endpoint) for endpoint in ENDPOINTS]
    tables += [
        model.table(warehouse) for model in (DAILY, COMPARISON, OUTLOOK, COMBINED)
    ]

    start_times_df = (
        responses.filter(F.col("run_kind") == SCHEDULED)
        .select(F.unix_micros(RUN_KEY))
        .distinct()
    )
    run_times = [
        EPOCH + timedelta(microseconds=micros) for (micros,) in start_times_df.collect()
    ]
    history, counts_by_table = [], {}
    for run_time, result in run_backlog(
        responses, registry, lake, warehouse, run_times
    ):
        if result.gate_passed:
            union_df = union_with_label(
                "table", {table.name: table.read().select() for table in tables}
            )
            counts_by_table = dict(union_df.groupBy("table").count().collect())
        row_counts = [counts_by_table.get(table.name, 0) for table in tables]
        history.append((run_time, result.files_landed, result.gate_passed, *row_counts))
    return create_literal_df(spark, history, parse_columns(_RUN_HISTORY_SCHEMA))


def extract_to_lake(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate responses, land them with ingestion metadata and describe each lake document."""
    responses, registry = _read_responses_and_registry(spark, data_dir)
    lake = FolderLake(spark, lake_root) if lake_root else _create_lake(spark)
    warehouse = Warehouse.scratch(spark, "extract")
    extract.land(assess(responses, registry), responses, registry, lake, warehouse)
    json_text = F.col("content").cast("string")
    metadata = F.from_json(json_text, "pipeline_city_query string, ingested_at string")
    top_level_keys = F.array_distinct(F.json_object_keys(json_text))
    landed_df = lake.with_content(
        materialize(filter_lake_documents(lake.listing()))
    ).select(
        F.col("file_path").alias("storage_key"),
        "endpoint",
        F.inline(F.array(metadata)),
        F.size(top_level_keys).cast("bigint").alias("top_level_keys"),
    )
    return landed_df.withColumn("ingested_at", parse_iso(F.col("ingested_at")))


def failed_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the registered cities that caused each scheduled run to fail, with reasons."""
    responses, registry = _read_responses_and_registry(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "gate")
    assessed = assess(responses.filter(F.col("run_kind") == SCHEDULED), registry)
    for failure in gate.report_missed_cities(assessed, registry, warehouse):
        log.info("%s", failure)
    return gate.missed_cities_table(warehouse).read().drop("run_id")


def ingest_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return each full document with its raw rows or rejection reason."""
    return extract.rehearse(*_read_responses_and_registry(spark, data_dir))


def manual_extract(
    spark: SparkSession, data_dir: str, city: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Land the manual runs and return each city's status, storage keys and first error."""
    responses, registry = _read_responses_and_registry(spark, data_dir)
    return extract.run_manual(
        responses, registry, _create_lake(spark), city, dry_run
    ).outcomes


def run_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise each manual run and write the summaries and per-city results as JSON."""
    responses, registry = _read_responses_and_registry(spark, data_dir)
    manual_runs = extract.run_manual(
        responses, registry, _create_lake(spark), dry_run=True
    )
    manual_runs = replace(manual_runs, outcomes=materialize(manual_runs.outcomes))
    manual_runs.write_report(Warehouse.scratch(spark, "summary"), as_of)
    return manual_runs.summaries()


def single_city_dry_run(
    spark: SparkSession, data_dir: str, city: str = "PORT VELMUTH"
) -> DataFrame:
    """Preview the validation result, document and storage key of each response for one city."""
    return extract.preview_city(*_read_responses_and_registry(spark, data_dir), city)


def load_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all observations from the lake and return the resulting raw table."""
    return _load_endpoint(spark, data_dir, CURRENT)


def load_forecast_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all forecast intervals from the lake and return the resulting raw table."""
    return _load_endpoint(spark, data_dir, FORECAST)


def load_one_date(
    spark: SparkSession,
    data_dir: str,
    day: date | None = DEFAULT_AS_OF.date(),
    dry_run: bool = False,
) -> DataFrame:
    """Append one write date to the existing raw tables and return load metrics per endpoint."""
    warehouse = Warehouse.scratch(spark, "load", history=data_dir)
    totals_df = load.load_lake(
        _read_captured_lake(spark, data_dir), warehouse, day, dry_run
    ).totals()
    union_df = union_with_label(
        "endpoint", {name: warehouse.raw(name).read().select() for name in ENDPOINTS}
    )
    row_counts_df = union_df.groupBy("endpoint").agg(F.count("*").alias("table_rows"))
    return totals_df.join(row_counts_df, "endpoint", "left").fillna(0)


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first two rows that a full load would append to each raw table."""
    output_columns = ("file_path", "city_name", "dt", "temp", "ingested_at")
    preview_df = load.preview_load(_read_captured_lake(spark, data_dir))
    return preview_df.select("endpoint", "position", "total_rows", *output_columns)


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows a full load would ingest or skip, by endpoint and write date."""
    parsed_df = parse_documents(_read_captured_lake(spark, data_dir).documents())
    return load.count_by_date(parsed_df).drop("dates")


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lake files and return them with their rejection reasons."""
    quarantine = Warehouse.scratch(spark, "quarantine").quarantine
    quarantine.append(
        get_rejected_files(
            parse_documents(_read_captured_lake(spark, data_dir).documents())
        )
    )
    return quarantine.read().select("file_path", "endpoint", "reason")


def build_models(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish all six models in `stg_weather` and `mart_weather` and return their sizes."""
    warehouse = Warehouse(spark, workspace(spark, "models"), history=data_dir)
    build.build_models(warehouse, as_of)
    return build.describe_models(warehouse)


def model_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the models and write each column's profile: type, nulls, distinct values and range."""
    warehouse = Warehouse.scratch(spark, "catalog", history=data_dir)
    build.build_models(warehouse, as_of)
    return write_data_dictionary(warehouse)


def rebuild_from_lake(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild every table and model from the lake and return their sizes and failed test counts."""
    warehouse = Warehouse.scratch(spark, "rebuild")
    return recovery.rebuild(_read_captured_lake(spark, data_dir), warehouse, as_of)


def unloaded_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lake dates missing from the raw tables and return per-date counts before and after."""
    warehouse = Warehouse.scratch(spark, "repair", history=data_dir)
    return recovery.repair_unloaded_dates(
        _read_captured_lake(spark, data_dir), warehouse
    )


def historical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each city's missing days from the archive and return a row per filled city and day."""
    warehouse = Warehouse.scratch(spark, "backfill", history=data_dir)
    return recovery.backfill(read_table(spark, data_dir, "backfill_weather"), warehouse)


def observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lake observations by city and observation time and return each row with its action."""
    table = maintenance.latest_records_table(
        Warehouse.scratch(spark, "upsert"), CURRENT
    )
    maintenance.upsert_latest_records(
        table, read_table(spark, data_dir, "current_weather")
    )
    incoming_df = raw_rows(
        parse_documents(_read_captured_lake(spark, data_dir).documents()), CURRENT
    )
    changes_df = maintenance.upsert_latest_records(table, incoming_df, "file_path")
    merged_df = table.read().select(
        *READING_KEY, "ingested_at", "temp", "humidity", "weather_main"
    )
    return _with_actions(merged_df, changes_df)


def latest_forecast_upsert(
    spark: SparkSession, data_dir: str, since: datetime = NEW_ROWS_SINCE
) -> DataFrame:
    """Upsert forecasts fetched at or after `since`, keeping the latest per city and forecast time."""
    forecast_df = read_table(spark, data_dir, "forecast_weather")
    is_new = F.col("ingested_at") >= instant(since)
    table = maintenance.latest_records_table(
        Warehouse.scratch(spark, "upsert"), FORECAST
    )
    maintenance.upsert_latest_records(table, forecast_df.filter(~is_new))
    changes_df = maintenance.upsert_latest_records(table, forecast_df.filter(is_new))
    with_counts_df = table.read().join(
        maintenance.count_distinct_fetches(forecast_df), list(READING_KEY)
    )
    return _with_actions(with_counts_df, changes_df).select(
        "city_name",
        F.timestamp_seconds("dt").alias("forecast_at_utc"),
        "ingested_at",
        "temp",
        "pop",
        "weather_main",
        "fetch_count",
        "action",
    )


def daily_mart_refresh(
    spark: SparkSession, data_dir: str, since: datetime = NEW_ROWS_SINCE
) -> DataFrame:
    """Build the daily mart as of `since`, then refresh only the dates that changed."""
    staged_df = stage_current(read_table(spark, data_dir, "current_weather"))
    warehouse = Warehouse.scratch(spark, "refresh")
    build.build_daily_mart(
        warehouse, staged_df.filter(F.col("ingested_at") < instant(since))
    )
    return maintenance.refresh_daily_mart(warehouse, staged_df, since).select(
        *DAILY_KEY,
        "avg_temp_c",
        "dominant_weather",
        "snapshot_count",
        "previous_snapshot_count"
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into a few large files and return each stored document's size and checksum."""
    warehouse = Warehouse.scratch(spark, "compact")
    table = maintenance.compact_lake(_read_captured_lake(spark, data_dir), warehouse)
    return table.read().select(
        "source_path",
        "storage_key",
        "endpoint",
        "write_date",
        F.octet_length("content").cast("bigint").alias("content_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
    )


def _read_responses_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    responses = read_table(spark, data_dir, "api_responses")
    return responses, read_table(spark, data_dir, "city_registry")


def _create_lake(spark: SparkSession) -> FolderLake:
    return FolderLake(spark, workspace(spark, "lake"))


def _read_captured_lake(spark: SparkSession, data_dir: str) -> CapturedLake:
    return CapturedLake(read_table(spark, data_dir, "lake_files"))


def _load_endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, "load")
    documents_df = _read_captured_lake(spark, data_dir).documents()
    load.load_documents(documents_df.filter(F.col("endpoint") == endpoint), warehouse)
    return warehouse.raw(endpoint).read().drop(RAW_DATE)


def _with_actions(merged_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    return merged_df.join(changes_df, list(READING_KEY), "left").fillna(
        {"action": "kept"}
    )
