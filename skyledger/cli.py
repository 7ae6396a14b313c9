"""CLI for running jobs from a scheduler or a shell: `python -m skyledger COMMAND --help`.

A command exits with status 1 if its job or check fails. Reports are never truncated: they are
printed in full or, if their size grows with the number of cities, saved and their path printed.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property
from importlib import import_module

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import instant
from skyledger.ingest.discovery import BUCKET
from skyledger.ingest.registry import UnknownCityError, build_default_registry
from skyledger.ingest.runs import RUN_KEY
from skyledger.models.published import PUBLISHED_MODELS
from skyledger.monitoring import health, quality, status
from skyledger.monitoring.dictionary import write_data_dictionary
from skyledger.monitoring.layers import WarehouseLayers
from skyledger.operators.calendar import DateRange
from skyledger.operators.frames import union_all
from skyledger.plans import build, extract, load, maintenance, recovery, scheduled
from skyledger.session import build_session, materialize
from skyledger.sources.lake import FolderLake
from skyledger.sources.warehouse import Namespaces, Warehouse
from skyledger.streaming.loading import ingest_lake

log = logging.getLogger(__name__)

_JOB_FAILURES = (
    scheduled.IncompleteRunError,
    extract.ExtractionError,
    quality.DataTestError,
    UnknownCityError,
    FileExistsError,
)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function = name.partition(".")
    try:
        return getattr(import_module(f"skyledger.{package}.queries"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


_OPTIONS = {
    "warehouse": {"required": True, "help": "root folder of the tables"},
    "history": {
        "help": "dataset whose raw tables hold the rows from before the first load"
    },
    "namespaces": {
        "nargs": 3,
        "default": (),
        "help": "names of raw, staging and mart namespace",
    },
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "the clock, in UTC; by default now",
    },
    "lake": {"required": True, "help": "data root of the JSON lake, a path or URI"},
    "tasks": {
        "type": int,
        "help": "tasks that list and read the lake; by default one per core",
    },
    "bucket": {"help": "URI of a bucket that mirrors the lake"},
    "registry": {
        "help": "CSV or Parquet with name, country and owm_query; by default ten cities"
    },
    "responses": {"required": True, "help": "Parquet table of the service's responses"},
    "archive": {"required": True, "help": "Parquet table of hourly history"},
    "run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "start of the run",
    },
    "only-run": {
        "type": datetime.fromisoformat,
        "help": "only the run that started then",
    },
    "city": {"help": "only this registered city"},
    "date": {"type": date.fromisoformat, "help": "only this date"},
    "days": {"type": int, "help": "how many dates, up to that of the clock"},
    "layer": {"choices": build.LAYERS, "help": "only this layer"},
    "stage": {"choices": tuple(health.STAGE_FILTERS), "help": "only this stage"},
    "dry-run": {
        "action": "store_true",
        "help": "show what would happen and write nothing",
    },
    "json": {"action": "store_true", "help": "also write the lists of cities as JSON"},
    "models": {"action": "store_true", "help": "update the models after each batch"},
    "name": {
        "required": True,
        "type": _find_query,
        "help": "such as models.city_weather_daily",
    },
    "dataset": {"required": True, "help": "folder of the Parquet tables"},
    "output": {
        "help": "new folder for the result as Parquet; without it, all rows are printed"
    },
}


class CommandContext:
    """A command's parsed arguments, with lazy access to its lake, warehouse and inputs."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    @cached_property
    def as_of(self) -> datetime:
        """The reference time: `--as-of` if given, otherwise the time of first access."""
        return self.args.as_of or datetime.now(UTC)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at `--warehouse`."""
        namespaces = Namespaces(*self.args.namespaces)
        return Warehouse(self.spark, self.args.warehouse, namespaces, self.args.history)

    @cached_property
    def lake(self) -> FolderLake:
        """The JSON lake."""
        return FolderLake(self.spark, self.args.lake, self.args.tasks)

    @cached_property
    def registry(self) -> DataFrame:
        """The cities that a run must cover."""
        if not self.args.registry:
            return build_default_registry(self.spark)
        return self.read(self.args.registry, schemas.CITY_REGISTRY)

    @cached_property
    def responses(self) -> DataFrame:
        """The weather API responses."""
        return self.read(self.args.responses, schemas.API_RESPONSES)

    def read(self, path: str, columns: schemas.Columns) -> DataFrame:
        """Read a `.csv` path as CSV with a header, or any other as Parquet, using the schema."""
        reader = self.spark.read.schema(schemas.to_ddl(columns))
        return (
            reader.csv(path, header=True)
            if path.endswith(".csv")
            else reader.parquet(path)
        )


def run_command(call: CommandContext) -> None:
    """Land a scheduled run's responses, check completeness, load its date and build the models."""
    result = scheduled.run_scheduled(
        call.responses,
        call.registry,
        call.lake,
        call.warehouse,
        call.args.run_time,
        call.args.dry_run,
    )
    result.raise_if_failed()


def extract_command(call: CommandContext) -> None:
    """Write the responses of manually triggered runs to the lake."""
    responses = call.responses
    if call.args.only_run:
        responses = responses.filter(responses[RUN_KEY] == instant(call.args.only_run))
    runs = extract.run_manual(
        responses, call.registry, call.lake, call.args.city, call.args.dry_run
    )
    _print_report(runs.summaries().drop("failed_cities"), RUN_KEY)
    if not call.args.dry_run:
        print("Results per city:", runs.write_report(call.warehouse, call.as_of))
    elif call.args.city:
        _print_report(
            extract.preview_city(runs.responses, call.registry, call.args.city),
            "response_id",
        )
    else:
        _print_report(runs.outcomes, RUN_KEY, "city")
    runs.raise_if_failed()


def rehearse_command(call: CommandContext) -> None:
    """Preview in full the lake documents and raw rows that the responses would produce."""
    _print_report(
        extract.rehearse(call.responses, call.registry), "storage_key", "position"
    )


def load_command(call: CommandContext) -> None:
    """Append the lake's documents to the raw tables."""
    if call.args.dry_run:
        _print_report(
            load.preview_load(call.lake, call.args.date), "endpoint", "position"
        )
    else:
        _print_report(
            load.load_lake(call.lake, call.warehouse, call.args.date).totals(),
            "endpoint",
        )


def stream_command(call: CommandContext) -> None:
    """Incrementally load lake files added since the last run, exactly once."""
    ingest_lake(call.lake, call.warehouse, call.as_of if call.args.models else None)


def build_command(call: CommandContext) -> None:
    """Rebuild and publish the models."""
    build.build_models(call.warehouse, call.as_of, call.args.layer)
    if not call.args.layer:
        _print_report(build.describe_models(call.warehouse), "schema_name", "model")


def catalog_command(call: CommandContext) -> None:
    """Write and print a data dictionary of the published models for dashboard authors."""
    build.restore_catalog(call.warehouse)
    _print_report(write_data_dictionary(call.warehouse), "model", "column_name")


def quality_command(call: CommandContext) -> None:
    """Run the data tests on the published models."""
    build.restore_catalog(call.warehouse)
    models = {
        name: PUBLISHED_MODELS[name].read(call.warehouse) for name in quality.TEST_SUITE
    }
    results = materialize(quality.run_suite(models))
    _print_report(results, "model", "column_name", "test_name")
    quality.raise_if_failed(results)


def health_command(call: CommandContext) -> bool:
    """Find the pipeline stage at which recent data is missing."""
    build.restore_catalog(call.warehouse)
    dates = health.get_check_dates(
        call.as_of, call.args.days or health.DEFAULT_DAYS, call.args.date
    )
    layers = WarehouseLayers(
        call.warehouse, call.lake.listing(dates), call.registry, dates
    )
    reports = health.check_health(
        layers, call.as_of, call.args.stage, call.lake.backend
    )
    for name, report in reports.items():
        if name != "absent_cities":
            print(name)
            _print_report(
                report, *(["stage_order"] if name == "summary" else report.columns[:2])
            )
    print("All reports:", health.write_reports(reports, call.warehouse, call.as_of))
    return health.is_healthy(reports)


def status_command(call: CommandContext) -> None:
    """Show which layers have data for each recent date, and what to run next."""
    lakes = [
        call.lake,
        *([FolderLake(call.spark, call.args.bucket)] if call.args.bucket else []),
    ]
    dates = DateRange.last_days(call.as_of, call.args.days or status.DEFAULT_DAYS)
    listing = union_all(lake.listing(dates) for lake in lakes)
    layers = WarehouseLayers(call.warehouse, listing, call.registry, dates)
    city_status = materialize(status.build_city_status(layers))
    status_matrix = materialize(status.build_status_matrix(city_status, layers))
    backend = BUCKET if call.args.bucket else call.lake.backend
    _print_report(
        status.build_status_report(city_status, layers, backend).drop("missing_cities"),
        status.DATE,
    )
    _print_report(
        status.get_next_actions(status_matrix, layers).filter("is_latest"), status.DATE
    )
    missing = status.find_missing_from_mart(city_status, layers)
    print(
        "Absent from the mart:",
        call.warehouse.write_report("absent_cities", call.as_of, missing),
    )
    if call.args.json:
        records = status.build_json_records(city_status, status_matrix)
        print(
            "Cities per layer:",
            call.warehouse.write_report("status", call.as_of, records),
        )


def backfill_command(call: CommandContext) -> None:
    """Backfill each city's missing observation dates from an archive."""
    archive = call.read(call.args.archive, schemas.CURRENT_WEATHER)
    filled = recovery.backfill(archive, call.warehouse)
    totals = [F.count("*").alias("cities"), F.sum("rows_added").alias("rows_added")]
    _print_report(filled.groupBy("weather_date").agg(*totals), "weather_date")
    print(
        "Filled days per city:",
        call.warehouse.write_report("backfill", call.as_of, filled),
    )


def repair_command(call: CommandContext) -> None:
    """Load the lake dates that are missing from the raw tables."""
    _print_report(
        recovery.repair_unloaded_dates(call.lake, call.warehouse), "write_date"
    )


def catch_up_command(call: CommandContext) -> None:
    """Compare the marts with the raw tables, and rebuild the marts if any date is stale."""
    checks = recovery.repair_stale_marts(call.warehouse, call.registry, call.as_of)
    _print_report(checks, health.DATE_COLUMN, F.desc("phase"))


def rebuild_command(call: CommandContext) -> None:
    """Populate a new warehouse from the entire lake."""
    _print_report(recovery.rebuild(call.lake, call.warehouse, call.as_of), "dataset")


def compact_command(call: CommandContext) -> None:
    """Copy the lake's new documents into a compacted table of a few large files."""
    log.info(
        "Packed into %s",
        maintenance.compact_lake(call.lake, call.warehouse).location.uri,
    )


def query_command(call: CommandContext) -> None:
    """Run a named query on a dataset."""
    result = call.args.name(call.spark, call.args.dataset)
    if call.args.output:
        result.write.parquet(call.args.output)
    else:
        _print_report(result)


_WAREHOUSE_OPTIONS = ("warehouse", "namespaces", "history", "as-of")
_LAKE_OPTIONS = (*_WAREHOUSE_OPTIONS, "lake", "tasks")
_RESPONSE_OPTIONS = (*_LAKE_OPTIONS, "registry", "responses")

# Maps each command name to its handler and supported options.
COMMANDS: dict[str, tuple[Callable[[CommandContext], bool | None], tuple[str, ...]]] = {
    "run": (run_command, (*_RESPONSE_OPTIONS, "run-time", "dry-run")),
    "extract": (extract_command, (*_RESPONSE_OPTIONS, "only-run", "city", "dry-run")),
    "rehearse": (rehearse_command, ("registry", "responses")),
    "load": (load_command, (*_LAKE_OPTIONS, "date", "dry-run")),
    "stream": (stream_command, (*_LAKE_OPTIONS, "models")),
    "build": (build_command, (*_WAREHOUSE_OPTIONS, "layer")),
    "catalog": (catalog_command, _WAREHOUSE_OPTIONS),
    "test": (quality_command, _WAREHOUSE_OPTIONS),
    "health": (health_command, (*_LAKE_OPTIONS, "registry", "date", "days", "stage")),
    "status": (status_command, (*_LAKE_OPTIONS, "bucket", "registry", "days", "json")),
    "backfill": (backfill_command, (*_WAREHOUSE_OPTIONS, "archive")),
    "repair": (repair_command, _LAKE_OPTIONS),
    "catch-up": (catch_up_command, (*_WAREHOUSE_OPTIONS, "registry")),
    "rebuild": (rebuild_command, _LAKE_OPTIONS),
    "compact": (compact_command, _LAKE_OPTIONS),
    "query": (query_command, ("name", "dataset", "output")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        succeeded = args.job(CommandContext(build_session(), args)) is not False
    except _JOB_FAILURES as error:
        log.error("%s", error)
        return 1
    return 0 if succeeded else 1


def _print_report(report: DataFrame, *order_by: Column | str) -> None:
    """Print all rows without truncation, fetching one partition at a time."""
    cells = [
        F.coalesce(report[name].cast("string"), F.lit("NULL"))
        for name in report.columns
    ]
    lines = (report.orderBy(*order_by) if order_by else report).select(
        F.concat_ws(" | ", *cells)
    )
    print(f"| {' | '.join(report.columns)} |")
    for (line,) in lines.toLocalIterator():
        print(f"| {line} |")
