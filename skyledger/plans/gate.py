"""Report which registered cities a failed scheduled run missed, and why."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import as_utc
from skyledger.ingest.runs import RUN_KEY, find_missing_responses
from skyledger.sources.tables import VersionedTable
from skyledger.sources.warehouse import Warehouse

_MISSED_CITIES_SCHEMA = """
    run_started_at timestamp, endpoint string, city string, attempts bigint, verdict string,
    http_status bigint, last_attempt_at timestamp, run_id string
"""


def run_id_of(run_time: datetime) -> str:
    """Return the ID of the scheduled run that started at `run_time`."""
    return f"scheduled-{as_utc(run_time):%Y%m%dT%H%M%S%fZ}"


def missed_cities_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of cities without a valid response, partitioned by run ID."""
    return warehouse.mart_table("missed_cities", _MISSED_CITIES_SCHEMA, "run_id")


def report_missed_cities(
    assessed: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> list[str]:
    """Write the missed cities for each scheduled run in `assessed`, overwriting its earlier report.

    Returns a message for each run and endpoint that failed.
    """
    table = missed_cities_table(warehouse)
    run_ids = table.partitions_of(assessed.withColumn("run_id", _run_id()))
    failures = _write_failure_report(
        find_missing_responses(assessed, registry), run_ids, registry, table
    )
    return [message for _, message in failures]


def gate_failures(
    assessed: DataFrame,
    registry: DataFrame,
    run_times: Sequence[datetime],
    warehouse: Warehouse | None,
) -> dict[str, str]:
    """Return gate failure messages by run ID. Current weather failures take precedence.

    If `warehouse` is given, the missed cities are written there and the message includes their
    location. A run that passes on retry has its report cleared.
    """
    missed_df = find_missing_responses(assessed, registry, run_times)
    table = warehouse and missed_cities_table(warehouse)
    return dict(
        reversed(
            _write_failure_report(
                missed_df, list(map(run_id_of, run_times)), registry, table
            )
        )
    )


def _run_id() -> Column:
    return F.date_format(RUN_KEY, "'scheduled-'yyyyMMdd'T'HHmmssSSSSSS'Z'")


def _write_failure_report(
    missed_df: DataFrame,
    run_ids: list[str],
    registry: DataFrame,
    table: VersionedTable | None,
) -> list[tuple[str, str]]:
    missed_df, location_suffix = missed_df.withColumn("run_id", _run_id()), ""
    if table:
        table.replace_partitions(missed_df, emptied=run_ids)
        missed_df = table.read_partitions(run_ids)
        location_suffix = f"; they are in {table.full_name} at {table.location.uri}"
    failures = sorted(missed_df.groupBy("run_id", "endpoint").count().collect())
    city_total_text = f"{registry.count()} registered cities" if failures else ""
    return [
        (
            run_id,
            f"{run_id}: {count} of {city_total_text} have no good {endpoint} response{location_suffix}",
        )
        for run_id, endpoint, count in failures
    ]
