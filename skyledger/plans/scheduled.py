"""Six-hourly job: land API responses, check completeness, load the run date and update models."""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import as_utc, instant
from skyledger.ingest.extraction import (
    assess,
    build_landing_documents,
    get_latest_per_storage_key,
)
from skyledger.ingest.runs import RUN_KEY, SCHEDULED
from skyledger.plans.build import update_models
from skyledger.plans.extract import record_refusals
from skyledger.plans.gate import gate_failures, run_id_of
from skyledger.plans.load import load_documents
from skyledger.session import run_concurrently
from skyledger.sources.folders import Location
from skyledger.sources.lake import FolderLake
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_EXTRACT_MARKER = "extract.json"


class IncompleteRunError(RuntimeError):
    """A scheduled run is missing data for a registered city, so nothing was loaded."""


@dataclass(frozen=True)
class RunResult:
    """Outcome of a scheduled run. `gate_failure` says what was missing and where it is recorded."""

    files_landed: int
    gate_failure: str | None

    @property
    def gate_passed(self) -> bool:
        """Whether every registered city succeeded on both endpoints."""
        return self.gate_failure is None

    def raise_if_failed(self) -> None:
        """Raise `IncompleteRunError` if the completeness gate failed."""
        if self.gate_failure:
            raise IncompleteRunError(self.gate_failure)


def run_scheduled(
    responses: DataFrame,
    registry: DataFrame,
    lake: FolderLake,
    warehouse: Warehouse,
    run_time: datetime,
    dry_run: bool = False,
) -> RunResult:
    """Execute the scheduled run that started at `run_time`.

    Valid responses are always landed. A run that fails the completeness gate records its missing
    cities and loads nothing. A run that passes loads all documents for its date, so the second run
    on a date appends the first run's documents again. Models are updated incrementally: only days
    with new rows are read, but the result matches a full rebuild.

    Reruns are idempotent: completed steps are skipped and the rest are retried without duplicating
    rows. A run that failed the gate starts over, since late-arriving responses may have completed
    it. A dry run returns the same result without writing anything.
    """
    if dry_run:
        return _simulate_run(responses, registry, run_time)
    return dict(run_backlog(responses, registry, lake, warehouse, [run_time]))[
        as_utc(run_time)
    ]


def run_backlog(
    responses: DataFrame,
    registry: DataFrame,
    lake: FolderLake,
    warehouse: Warehouse,
    run_times: Iterable[datetime],
) -> Iterator[tuple[datetime, RunResult]]:
    """Execute runs in time order, as in `run_scheduled`, yielding each result on completion.

    Response validation and gate checks don't depend on earlier runs, so one pass covers all runs.
    Documents are landed one run at a time, since a load must not see a later run's documents.
    """
    state_dirs = {
        as_utc(run_time): warehouse.root / "runs" / run_id_of(run_time)
        for run_time in run_times
    }
    pending_runs = sorted(
        time for time in state_dirs if not (state_dirs[time] / _EXTRACT_MARKER).exists()
    )
    extract_results = _extract_runs(responses, registry, lake, warehouse, pending_runs)
    for run_time, state_dir in sorted(state_dirs.items()):
        if run_time in pending_runs:
            result = next(extract_results)
            if result.gate_passed:
                (state_dir / _EXTRACT_MARKER).write_text(json.dumps(asdict(result)))
        else:
            result = RunResult(**json.loads((state_dir / _EXTRACT_MARKER).read_text()))
        log.info("%s: %s", state_dir.name, result)

        if result.gate_passed:
            _run_once(
                state_dir / "load.done", partial(_load, lake, warehouse, run_time)
            )
            _run_once(
                state_dir / "build.done", partial(update_models, warehouse, run_time)
            )
        yield run_time, result


def _extract_runs(
    responses: DataFrame,
    registry: DataFrame,
    lake: FolderLake,
    warehouse: Warehouse,
    run_times: Sequence[datetime],
) -> Iterator[RunResult]:
    """Lazily land each run and yield its result. All gates are checked while the first lands."""
    assessed_df = assess(
        responses.filter(_scheduled_runs_predicate(*run_times)), registry
    )

    def land_run(run_time: datetime) -> int:
        run_filter = _scheduled_runs_predicate(run_time)
        return lake.land(
            build_landing_documents(
                assessed_df.filter(run_filter), responses.filter(run_filter), registry
            )
        )

    first_file_count, failures, _ = run_concurrently(
        lake.spark,
        partial(land_run, run_times[0]),
        partial(gate_failures, assessed_df, registry, run_times, warehouse),
        partial(record_refusals, assessed_df, warehouse),
    )
    for index, run_time in enumerate(run_times):
        file_count = land_run(run_time) if index else first_file_count
        yield RunResult(file_count, failures.get(run_id_of(run_time)))


def _simulate_run(
    responses: DataFrame, registry: DataFrame, run_time: datetime
) -> RunResult:
    assessed_df = assess(
        responses.filter(_scheduled_runs_predicate(run_time)), registry, store=False
    )
    check_gate = partial(gate_failures, assessed_df, registry, [run_time], None)
    file_count, failures = run_concurrently(
        responses.sparkSession,
        get_latest_per_storage_key(assessed_df).count,
        check_gate,
    )
    return RunResult(file_count, failures.get(run_id_of(run_time)))


def _scheduled_runs_predicate(*run_times: datetime) -> Column:
    return (F.col("run_kind") == SCHEDULED) & F.col(RUN_KEY).isin(
        *map(instant, run_times)
    )


def _load(lake: FolderLake, warehouse: Warehouse, run_time: datetime) -> None:
    load_documents(lake.documents(run_time.date()), warehouse, run_id_of(run_time))


def _run_once(marker: Location, step: Callable[[], None]) -> None:
    if marker.exists():
        log.info("Skipping a finished step: %s", marker.uri)
        return
    step()
    marker.write_text("")
