"""Streaming ingestion into the warehouse. Each job processes the available data and then returns."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.paths import MAIN_ROOT
from skyledger.ingest.discovery import filter_lake_documents
from skyledger.operators.latest import first_per_key
from skyledger.operators.skew import repartition_if_small
from skyledger.plans.build import update_models
from skyledger.plans.load import load_documents
from skyledger.schemas import CURRENT_WEATHER, FETCH_KEY
from skyledger.sources.lake import FolderLake
from skyledger.sources.warehouse import RAW_DATE, RawTable, Warehouse, with_raw_date
from skyledger.streaming.runner import process_available_batches


def ingest_lake(
    lake: FolderLake, warehouse: Warehouse, as_of: datetime | None = None
) -> None:
    """Run `ingest_files` on the files added to the lake since the last call."""
    ingest_files(
        lake.arrivals(warehouse.raw_location("arrived_files")), warehouse, as_of
    )


def ingest_files(
    files: DataFrame, warehouse: Warehouse, as_of: datetime | None = None
) -> None:
    """Load each new file under the lake's main root exactly once, or quarantine it.

    If `as_of` is given, update all models as of that time after each micro-batch.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        load_documents(repartition_if_small(batch_df, "file_path"), warehouse, load_id)
        if as_of:
            update_models(warehouse, as_of)

    documents = filter_lake_documents(files.select("file_path", "content"))
    process_available_batches(
        documents.filter(F.col("root") == MAIN_ROOT),
        warehouse,
        "lake_files",
        write_batch,
    )


def deduplicated_table(warehouse: Warehouse) -> RawTable:
    """Return the table of raw observations deduplicated by `FETCH_KEY`."""
    return RawTable(
        warehouse.raw_location("distinct_current_weather"),
        CURRENT_WEATHER | {RAW_DATE: "date"},
        partition_by=(RAW_DATE,),
        sort_by=FETCH_KEY,
    )


def deduplicate(observations: DataFrame, warehouse: Warehouse) -> None:
    """Append the raw observations that are not already in `deduplicated_table`.

    Data may be reloaded years later, so the table itself serves as the deduplication state.
    """
    table = deduplicated_table(warehouse)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        existing_df = table.read_days(table.partitions_of(batch_df))
        deduplicated_df = first_per_key(batch_df, FETCH_KEY, [RAW_DATE])
        table.append(
            deduplicated_df.join(existing_df, list(FETCH_KEY), "left_anti"), load_id
        )

    process_available_batches(
        with_raw_date(observations), warehouse, table.name, write_batch
    )
