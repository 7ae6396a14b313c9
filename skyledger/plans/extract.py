"""Land API responses in the lake for scheduled and manual runs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.paths import storage_key
from skyledger.ingest import extraction, runs
from skyledger.ingest.documents import (
    ALL_RAW_COLUMNS,
    parse_documents,
    explode_raw_rows,
)
from skyledger.ingest.registry import build_lookup_keys, select_city
from skyledger.schemas import ENDPOINTS
from skyledger.session import run_concurrently
from skyledger.sources.lake import FolderLake
from skyledger.sources.warehouse import Warehouse


class ExtractionError(RuntimeError):
    """Raised when every city in a manual run fails."""


def land(
    assessed: DataFrame,
    responses: DataFrame,
    registry: DataFrame,
    lake: FolderLake,
    warehouse: Warehouse,
) -> int:
    """Write valid responses to the lake and record the rejected ones.

    Returns the number of files landed.
    """
    file_count, _ = run_concurrently(
        warehouse.spark,
        lambda: lake.land(
            extraction.build_landing_documents(assessed, responses, registry)
        ),
        lambda: record_refusals(assessed, warehouse),
    )
    return file_count


def record_refusals(assessed: DataFrame, warehouse: Warehouse) -> None:
    """Append rejected responses to the refusals table, skipping those already recorded."""
    rejected_df = extraction.refusals(assessed)
    warehouse.refusals.append(
        rejected_df.join(warehouse.refusals.read(), "response_id", "left_anti")
    )


def preview_city(responses: DataFrame, registry: DataFrame, city: str) -> DataFrame:
    """Preview the landing result of each response for one city without writing anything."""
    city_registry_df = select_city(registry, city)
    selected_df = _filter_selected_responses(responses, city_registry_df).filter(
        F.col("endpoint").isin(*ENDPOINTS)
    )
    document = F.when(F.col("storage_key").isNotNull(), extraction.stamped_document())
    return extraction.assess(selected_df, city_registry_df, store=False).select(
        "response_id",
        "city",
        "endpoint",
        "verdict",
        "storage_key",
        document.alias("document"),
    )


def rehearse(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Dry-run ingestion, returning every document that would be landed and its raw rows in full.

    `document` is populated only on its first row. A document that would be quarantined has a single
    row with its `reject_reason`. Neither the lake nor any table is modified.
    """
    documents_df = extraction.build_landing_documents(
        extraction.assess(responses, registry), responses, registry
    )
    key = storage_key(F.col("endpoint"), F.col("city"), F.col("fetched_at")).alias(
        "storage_key"
    )
    files_df = documents_df.select(
        key, "endpoint", "document", F.col("document").alias("content")
    )
    return explode_raw_rows(parse_documents(files_df)).select(
        "storage_key",
        (F.col("place") + 1).cast("bigint").alias("position"),
        "endpoint",
        F.col("reason").alias("reject_reason"),
        F.when(F.col("place") == 0, F.col("document")).alias("document"),
        *ALL_RAW_COLUMNS,
    )


@dataclass(frozen=True)
class ManualExtraction:
    """The result of `run_manual`: `outcomes` has one row per run and city."""

    outcomes: DataFrame
    responses: DataFrame

    def summaries(self) -> DataFrame:
        """Return one row per run with its counts and failed cities."""
        return runs.summarise_runs(self.outcomes, self.responses)

    def write_report(self, warehouse: Warehouse, as_of: datetime) -> str:
        """Write each run's summary and per-city results as JSON and return the output directory."""
        records_df = runs.build_run_records(self.summaries(), self.outcomes)
        return warehouse.write_report("manual_runs", as_of, records_df)

    def raise_if_failed(self) -> None:
        """Raise `ExtractionError` if there is a run in which no city succeeded."""
        failed_run_id = (
            self.summaries().filter("run_failed").agg(F.min("run_id")).first()[0]
        )
        if failed_run_id:
            raise ExtractionError(f"Every city of {failed_run_id} failed")


def run_manual(
    responses: DataFrame,
    registry: DataFrame,
    lake: FolderLake,
    city: str | None = None,
    dry_run: bool = False,
) -> ManualExtraction:
    """Land the responses from manual runs, for one city or all cities.

    A city's current weather is processed before its forecast. Failures are isolated per city.
    """
    manual_df = selected_df = responses.filter(F.col("run_kind") == runs.MANUAL)
    if city is not None:
        registry = select_city(registry, city)
        selected_df = _filter_selected_responses(manual_df, registry)
    assessed = extraction.assess(selected_df, registry, store=not dry_run)
    latest_df = runs.get_latest_manual_responses(assessed)
    if not dry_run:
        lake.land(
            extraction.build_landing_documents(
                assessed, selected_df, registry, among=latest_df
            )
        )
    return ManualExtraction(runs.compute_city_outcomes(latest_df), manual_df)


def _filter_selected_responses(
    responses: DataFrame, city_registry_df: DataFrame
) -> DataFrame:
    """Filter responses to one city name, collecting its few lookup keys for predicate pushdown."""
    lookup_keys = [
        row.lookup_key for row in build_lookup_keys(city_registry_df).collect()
    ]
    return responses.filter(F.col("lookup_key").isin(lookup_keys))
