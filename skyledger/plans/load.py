"""Load lake documents into the raw tables."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import paths
from skyledger.functions.times import epoch_to_date
from skyledger.ingest.documents import (
    ALL_RAW_COLUMNS,
    parse_documents,
    raw_rows,
    get_rejected_files,
    row_times,
    explode_raw_rows,
)
from skyledger.operators.frames import labels
from skyledger.schemas import ENDPOINTS
from skyledger.session import run_concurrently, materialize
from skyledger.sources.lake import Lake
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COUNTS = ("files_found", "files_skipped", "rows_loaded")

_PREVIEW_SHARDS = 4096


@dataclass(frozen=True)
class LoadResult:
    """Load metrics. `per_date` holds the counts by `endpoint` and `write_date`."""

    per_date: DataFrame

    def totals(self) -> DataFrame:
        """Return the totals per endpoint, with zeros where no files were found."""
        distinct_dates = F.array_distinct(F.flatten(F.collect_list("dates")))
        totals_df = self.per_date.groupBy("endpoint").agg(
            *[F.sum(column).alias(column) for column in COUNTS],
            F.size(distinct_dates).cast("bigint").alias("dates_touched"),
        )
        endpoints_df = labels(totals_df.sparkSession, "endpoint", ENDPOINTS)
        return endpoints_df.join(totals_df, "endpoint", "left").fillna(0)

    def dates_touched(self, endpoint: str) -> list[str]:
        """Return the dates that received rows in an endpoint's raw table."""
        dates_df = self.per_date.filter(F.col("endpoint") == endpoint).select(
            F.explode("dates")
        )
        return [
            day
            for (day,) in dates_df.select(dates_df[0].cast("string"))
            .distinct()
            .collect()
        ]


def load_lake(
    lake: Lake,
    warehouse: Warehouse,
    write_date: date | None = None,
    dry_run: bool = False,
) -> LoadResult:
    """Load the documents for `write_date`, or all if omitted. A dry run only computes counts."""
    if dry_run:
        return LoadResult(
            count_by_date(parse_documents(lake.documents(write_date, dry_run=True)))
        )
    return load_and_count(lake.documents(write_date), warehouse)


def load_documents(
    documents_df: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> None:
    """Append documents to the raw tables and quarantine the invalid ones, parsing each once.

    Reloading the same files duplicates their rows, unless both loads share a `load_id`.
    """
    _write_parsed_documents(
        materialize(parse_documents(documents_df)), warehouse, load_id
    )


def load_and_count(documents_df: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Load documents like `load_documents` and return the counts per write date."""
    parsed_df = materialize(parse_documents(documents_df))
    _write_parsed_documents(parsed_df, warehouse)
    return LoadResult(count_by_date(parsed_df))


def _write_parsed_documents(
    parsed_df: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> None:
    # Count first to avoid empty writes.
    counts_df = parsed_df.groupBy("endpoint").agg(
        F.sum(F.size(row_times())).alias("rows"), F.count("reason").alias("skipped")
    )
    endpoint_counts, _ = run_concurrently(
        warehouse.spark, counts_df.collect, partial(_create_raw_tables, warehouse)
    )
    write_tasks = [
        partial(warehouse.append_raw, endpoint, raw_rows(parsed_df, endpoint), load_id)
        for endpoint, row_count, _ in endpoint_counts
        if row_count
    ]
    if any(row.skipped for row in endpoint_counts):
        write_tasks.append(
            partial(warehouse.quarantine.append, get_rejected_files(parsed_df), load_id)
        )
    run_concurrently(warehouse.spark, *write_tasks)
    for row in endpoint_counts:
        log.info("Loaded %s: %d rows, %d files set aside", *row)


def _create_raw_tables(warehouse: Warehouse) -> None:
    for endpoint in ENDPOINTS:
        warehouse.raw(endpoint).publish(load_ids=[])


def count_by_date(parsed_df: DataFrame) -> DataFrame:
    """Aggregate the `COUNTS` metrics and distinct row `dates` by endpoint and write date."""
    exploded_df = parsed_df.select(
        "endpoint",
        "write_date",
        "reason",
        F.posexplode_outer(row_times()).alias("place", "dt"),
    )
    return exploded_df.groupBy("endpoint", "write_date").agg(
        F.count_if(F.zeroifnull("place") == 0).alias("files_found"),
        F.count("reason").alias("files_skipped"),
        F.count("dt").alias("rows_loaded"),
        F.collect_set(epoch_to_date("dt")).alias("dates"),
    )


def preview_load(
    lake: Lake, write_date: date | None = None, sample_size: int = 2
) -> DataFrame:
    """Return the first rows a load would append per endpoint, with all columns and the total count.

    Nothing is written and each file is parsed once: files are hashed into shards, and each shard
    contributes its row count and first rows to the final ranking.
    """
    output_columns = ("file_path", *ALL_RAW_COLUMNS)
    parsed_df = parse_documents(lake.documents(write_date, dry_run=True))
    candidates_df = explode_raw_rows(
        parsed_df.filter("reason IS NULL"), sample_size
    ).select(
        "endpoint",
        F.pmod(F.hash("file_path"), F.lit(_PREVIEW_SHARDS)).alias("shard"),
        F.struct(paths.root_precedence(F.col("root")), "file_path", "place").alias(
            "order"
        ),
        F.when(F.col("place") == 0, F.size(row_times())).alias("rows"),
        *output_columns,
    )

    def select_top_rows(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys)
        position = F.col("position")
        ranked_df = df.withColumn(
            "position", F.row_number().over(window.orderBy("order"))
        )
        with_totals_df = ranked_df.withColumn("total_rows", F.sum("rows").over(window))
        subtotal = F.when(position == 1, F.col("total_rows"))
        return with_totals_df.filter(position <= sample_size).withColumn(
            "rows", subtotal
        )

    sample_df = select_top_rows(
        select_top_rows(candidates_df, "endpoint", "shard"), "endpoint"
    )
    return sample_df.select(
        "endpoint", F.col("position").cast("bigint"), "total_rows", *output_columns
    )
