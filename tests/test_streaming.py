"""Check that streams process each row exactly once despite out-of-order data and restarts."""

import uuid
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.models.published import COMPARISON, DAILY
from skyledger.plans.load import load_lake
from skyledger.schemas import to_ddl
from skyledger.session import SHUFFLE_PARTITIONS_CONF
from skyledger.sources.dataset import TABLES
from skyledger.sources.tables import AppendOnlyTable, VersionedTable
from skyledger.sources.warehouse import RawTable, Warehouse
from skyledger.streaming import loading, monitors, summaries
from tests.samples import (
    NOON,
    make_arrow_table,
    at,
    document,
    make_lake_file,
    write_lake_files,
    reading,
    response,
)
from tests.support import read_files_recursively, collect_sorted_tuples


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to a table's source directory and returns a stream over it."""

    def write_and_read_stream(table, *rows):
        source_dir = tmp_path / table
        source_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(table, rows), source_dir / f"{uuid.uuid4()}.parquet"
            )
        return spark.readStream.schema(to_ddl(TABLES[table])).parquet(str(source_dir))

    return write_and_read_stream


def run_with_crash_before_commit(target_class, method_name, job, *job_args):
    """Run a job and inject a failure after it writes a micro-batch but before Spark commits it."""
    original = getattr(target_class, method_name)

    def write_then_fail(*args):
        original(*args)
        raise ConnectionError

    with patch.object(target_class, method_name, write_then_fail), pytest.raises(
        StreamingQueryException
    ):
        job(*job_args)


def test_lake_files_are_loaded_exactly_once_after_crash(lake, lake_root, warehouse):
    write_lake_files(
        lake_root,
        [make_lake_file(name="Él + D'Or"), make_lake_file(name="Legacy", root="owm")],
    )
    run_with_crash_before_commit(
        RawTable, "append", loading.ingest_lake, lake, warehouse
    )
    malformed_file = make_lake_file(name="Bröken +", content="[")
    write_lake_files(
        lake_root, [make_lake_file(name="Later", time=at(-500)), malformed_file]
    )
    loading.ingest_lake(lake, warehouse)

    assert collect_sorted_tuples(warehouse.raw("current").read(), "city_name") == [
        ("Later",),
        ("Él + D'Or",),
    ]
    assert collect_sorted_tuples(warehouse.quarantine.read(), "file_path") == [
        (malformed_file["file_path"],)
    ]
    files_before = read_files_recursively(warehouse.root.uri)
    loading.ingest_lake(lake, warehouse)
    assert read_files_recursively(warehouse.root.uri) == files_before


def test_streaming_ingest_matches_batch_load(spark, lake, lake_root, warehouse):
    loading.ingest_lake(lake, warehouse)
    write_lake_files(
        lake_root,
        [make_lake_file(name=" Lead"), make_lake_file(name="Empty", content="")],
    )
    loading.ingest_lake(lake, warehouse)
    write_lake_files(
        lake_root,
        [
            make_lake_file(),
            make_lake_file(name=".Dot"),
            make_lake_file("forecast", "_Bar"),
        ],
    )
    loading.ingest_lake(lake, warehouse)
    batch_warehouse = Warehouse.scratch(spark, "test")
    load_lake(lake, batch_warehouse)

    def collect_tables(target_warehouse):
        tables = [
            target_warehouse.raw("current"),
            target_warehouse.raw("forecast"),
            target_warehouse.quarantine,
        ]
        return [collect_sorted_tuples(table.read()) for table in tables]

    assert collect_tables(warehouse) == collect_tables(batch_warehouse)
    assert list(map(len, collect_tables(warehouse))) == [3, 3, 1]


def test_models_refresh_each_batch_and_late_file_updates_its_event_date(
    deliver, warehouse
):
    def ingest_and_collect(hours, temp):
        file = make_lake_file(
            time=at(hours), content=document(time=at(hours), temp=temp)
        )
        loading.ingest_files(deliver("lake_files", file), warehouse, as_of=NOON)
        daily = DAILY.read(warehouse)
        comparison = COMPARISON.read(warehouse)
        return collect_sorted_tuples(daily, "avg_temp_c"), collect_sorted_tuples(
            comparison, "temp_c"
        )

    assert ingest_and_collect(0, 20) == ([(20.0,)], [(20.0,)])
    assert ingest_and_collect(-48, 10) == ([(10.0,), (20.0,)], [(20.0,)])


def test_duplicates_are_dropped_regardless_of_lateness(deliver, warehouse):
    old_row = reading(time=at(-9000))
    refetched_row = reading(time=at(-9000), fetched=NOON)
    stream = deliver("current_weather", old_row, old_row, reading())
    run_with_crash_before_commit(
        AppendOnlyTable, "append", loading.deduplicate, stream, warehouse
    )
    loading.deduplicate(deliver("current_weather", old_row, refetched_row), warehouse)
    assert loading.deduplicated_table(warehouse).read().count() == 3


def test_daily_totals_count_replayed_batch_once(deliver, warehouse):
    summaries.summarise_days(
        deliver("current_weather", reading(temp=1.0), reading("b")), warehouse
    )
    stream = deliver(
        "current_weather", reading(temp=2.0), reading(time=at(-9000), temp=7.0)
    )
    run_with_crash_before_commit(
        VersionedTable,
        "replace_partitions",
        summaries.summarise_days,
        stream,
        warehouse,
    )
    summaries.summarise_days(
        deliver("current_weather", reading(temp=6.0), reading()), warehouse
    )
    result = collect_sorted_tuples(
        summaries.read_daily_city_summary(warehouse),
        "city_name",
        "snapshot_count",
        "avg_temp",
    )
    assert result == [("Alder", 1, 7.0), ("Alder", 4, 3.0), ("b", 1, None)]


def test_response_counts_recover_after_crash(deliver, warehouse):
    stream = deliver(
        "api_responses", response(after=899), response(after=900, http_status=500)
    )
    run_with_crash_before_commit(
        VersionedTable, "upsert", monitors.count_responses, stream, warehouse
    )
    monitors.count_responses(deliver("api_responses", response(body="")), warehouse)
    assert collect_sorted_tuples(
        monitors.response_counts_table(warehouse).read().drop("window_date")
    ) == [
        ("current", at(0), 2, 1, 0, 0, 1),
        ("current", at(0.25), 1, 0, 1, 0, 0),
    ]


def test_state_store_uses_configured_shuffle_partition_count(spark, deliver, warehouse):
    original_count = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    expected_count = spark.sparkContext.defaultParallelism + 3
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, expected_count)
    try:
        monitors.track_times(deliver("current_weather", reading()), warehouse)
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, original_count)
    state_dir = warehouse.root / "streams" / "latest_city_times" / "state" / "0"
    assert sum(map(str.isdigit, state_dir.names())) == expected_count


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (monitors.track_times, monitors.latest_times_table),
        (monitors.track_conditions, monitors.latest_conditions_table),
        (monitors.count_responses, monitors.response_counts_table),
    ],
)
def test_monitor_rewrites_only_affected_partition(deliver, warehouse, job, table):
    source = "current_weather"
    rows = [reading(name) for name in "abcdefgh"]
    if job is monitors.count_responses:
        source = "api_responses"
        rows = [response(run=at(-24 * days)) for days in range(8)]
    job(deliver(source, *rows), warehouse)
    job(deliver(source, rows[0]), warehouse)
    target_table = table(warehouse)
    assert (
        target_table.read().count() == 8
        and len(target_table.partitions_of(target_table.read())) > 3
    )
    assert len(target_table.superseded_folders()) == 1


def test_late_row_does_not_overwrite_newer_observation(deliver, warehouse):
    monitors.track_conditions(
        deliver("current_weather", reading("a"), reading("b")), warehouse
    )
    late_row = reading("a", at(-1), at(5), temp=1.0)
    revised_row = reading("b", fetched=at(5), temp=2.0)
    monitors.track_conditions(
        deliver("current_weather", late_row, revised_row), warehouse
    )
    latest = monitors.latest_conditions_table(warehouse).read()
    assert collect_sorted_tuples(latest, "city_name", "temp") == [
        ("a", None),
        ("b", 2.0),
    ]


def test_forecast_match_updates_on_newer_forecast_or_closer_observation(
    deliver, warehouse
):
    def score_and_collect(forecasts, observations):
        streams = deliver("forecast_weather", *forecasts), deliver(
            "current_weather", *observations
        )
        summaries.score_forecasts(*streams, warehouse)
        pairs = summaries.forecast_errors_table(warehouse).read()
        return collect_sorted_tuples(pairs, "forecast_temp", "observed_temp")

    midnight = at(12)
    assert score_and_collect([], [reading(time=at(12.5), temp=10.0)]) == []
    assert score_and_collect(
        [reading(time=midnight, fetched=at(0), temp=20.0)], []
    ) == [(20.0, 10.0)]
    newer_forecasts = [
        reading(time=midnight, fetched=at(hours), temp=hours) for hours in (6.0, 12.0)
    ]
    assert score_and_collect(newer_forecasts, [reading(time=at(11.75), temp=11.0)]) == [
        (6.0, 11.0)
    ]
