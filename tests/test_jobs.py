"""Tests for job outputs, idempotency and recovery from partial failures."""

import shutil
from datetime import date
from unittest.mock import patch

import pytest

from skyledger import session
from skyledger.models.graph import Models
from skyledger.models.published import COMBINED, DAILY, PUBLISHED_MODELS
from skyledger.models.staging import stage_current, stage_forecast
from skyledger.plans import build, gate, load, maintenance, recovery, scheduled
from skyledger.sources.folders import Location
from skyledger.sources.lake import CapturedLake, FolderLake
from skyledger.sources.warehouse import RawTable
from tests.samples import (
    NOON,
    serialize_body,
    at,
    city,
    document,
    copy_with_overrides,
    make_dataframe,
    make_full_run_responses,
    make_lake_file,
    make_lake_path,
    write_lake_files,
    reading,
)
from tests.support import (
    read_files_recursively,
    uri_to_local_path,
    collect_sorted_tuples,
)


def count_raw_rows(warehouse):
    return [
        warehouse.raw(endpoint).read().count() for endpoint in ("current", "forecast")
    ]


@pytest.fixture
def run(spark, lake, warehouse):
    def run_scheduled(rows, **options):
        responses = make_dataframe(spark, "api_responses", rows)
        registry = make_dataframe(spark, "city_registry", map(city, "AB"))
        return scheduled.run_scheduled(
            responses, registry, lake, warehouse, NOON, **options
        )

    return run_scheduled


@pytest.fixture
def observe(spark, warehouse):
    return lambda *rows: warehouse.raw("current").append(
        make_dataframe(spark, "current_weather", rows)
    )


@pytest.fixture
def captured(spark):
    files = [
        make_lake_file(),
        make_lake_file("forecast"),
        make_lake_file(name="Broken", content="{"),
    ]
    return CapturedLake(make_dataframe(spark, "lake_files", files))


def test_dry_runs_write_no_output_or_temporary_files(
    run, captured, lake_root, warehouse
):
    with patch.object(session, "workspace", side_effect=AssertionError):
        assert run(make_full_run_responses("AB"), dry_run=True) == scheduled.RunResult(
            4, None
        )
        assert collect_sorted_tuples(load.preview_load(captured), "total_rows") == [
            (1,),
            (3,),
            (3,),
        ]
    assert not lake_root.exists() and not warehouse.root.exists()


def test_incomplete_run_lands_files_but_defers_load_until_complete(
    run, lake_root, warehouse
):
    rows = make_full_run_responses("AB")
    missed_cities = gate.missed_cities_table(warehouse)
    error_pattern = (
        f"scheduled-20250703T12.* 1 of 2 .* forecast .* {missed_cities.location.uri}"
    )
    for _ in range(2):
        with pytest.raises(scheduled.IncompleteRunError, match=error_pattern):
            run(rows[:-1]).raise_if_failed()
    assert collect_sorted_tuples(missed_cities.read(), "endpoint", "city") == [
        ("forecast", "B")
    ]
    assert (
        len(read_files_recursively(lake_root)) == 3
        and not warehouse.raw("current").exists()
    )
    assert run(rows).gate_passed and count_raw_rows(warehouse) == [2, 6]
    assert missed_cities.read().isEmpty()


def test_run_without_responses_reports_all_cities_as_missed(run, warehouse):
    assert not run([]).gate_passed
    assert gate.missed_cities_table(warehouse).read().count() == 4


def test_interrupted_run_resumes_without_duplicates(run, warehouse):
    rows = make_full_run_responses("AB")
    original_append = RawTable.append

    def fail_on_forecast_append(table, *args):
        if table.name == "forecast_weather":
            raise ConnectionError
        return original_append(table, *args)

    with patch.object(RawTable, "append", fail_on_forecast_append), pytest.raises(
        ConnectionError
    ):
        run(rows)
    assert count_raw_rows(warehouse) == [2, 0] and not DAILY.is_published(warehouse)

    with patch.object(FolderLake, "land") as mock_land:
        assert run(rows) == scheduled.RunResult(4, None)
    mock_land.assert_not_called()
    assert count_raw_rows(warehouse) == [2, 6] and DAILY.read(warehouse).count() == 2

    files_before = read_files_recursively(warehouse.root.uri)
    run(rows)
    assert read_files_recursively(warehouse.root.uri) == files_before


def test_backlog_is_assessed_once_and_each_load_excludes_later_runs(
    spark, lake, warehouse
):
    rows = [
        *make_full_run_responses("AB", at(-12)),
        *make_full_run_responses("A", at(-6)),
        *make_full_run_responses("AB"),
    ]
    responses = make_dataframe(spark, "api_responses", rows)
    registry = make_dataframe(spark, "city_registry", map(city, "AB"))
    runs = scheduled.run_backlog(
        responses, registry, lake, warehouse, [NOON, at(-12), at(-6)]
    )
    with patch.object(scheduled, "assess", wraps=scheduled.assess) as mock_assess:
        outcomes = [
            (result.files_landed, result.gate_passed, count_raw_rows(warehouse))
            for _, result in runs
        ]
    assert outcomes == [(4, True, [2, 6]), (2, False, [2, 6]), (4, True, [7, 21])]
    mock_assess.assert_called_once()


def test_repeated_load_appends_rows_and_quarantines_invalid_files(captured, warehouse):
    for _ in range(2):
        totals = load.load_lake(captured, warehouse, NOON.date()).totals()
    assert collect_sorted_tuples(totals) == [
        ("current", 2, 1, 1, 1),
        ("forecast", 1, 0, 3, 1),
    ]
    assert count_raw_rows(warehouse) == [2, 6]
    assert (
        collect_sorted_tuples(warehouse.quarantine.read(), "reason", "content")
        == [("bad_json", b"{")] * 2
    )


def test_load_writes_no_files_for_empty_date_or_dry_run(captured, warehouse):
    empty_date_totals = load.load_lake(captured, warehouse, date(2020, 1, 1)).totals()
    assert collect_sorted_tuples(empty_date_totals) == [
        ("current", 0, 0, 0, 0),
        ("forecast", 0, 0, 0, 0),
    ]
    dry_run_totals = load.load_lake(captured, warehouse, dry_run=True).totals()
    assert collect_sorted_tuples(dry_run_totals, "rows_loaded") == [(1,), (3,)]
    assert not read_files_recursively(warehouse.root.uri)


def test_build_is_limited_to_requested_layer(warehouse, observe):
    def list_published_models():
        return [
            name
            for name, model in PUBLISHED_MODELS.items()
            if model.is_published(warehouse)
        ]

    observe(reading())
    build.build_models(warehouse, NOON, "staging")
    assert list_published_models() == ["stg_current_weather", "stg_forecast_weather"]
    build.build_models(warehouse, NOON, "mart")
    assert len(list_published_models()) == 5 and not COMBINED.is_published(warehouse)
    with pytest.raises(ValueError, match="layer"):
        build.build_models(warehouse, NOON, "raw")


def test_incremental_update_matches_full_build_and_rewrites_only_changed_partitions(
    warehouse, observe
):
    observe(
        reading("a", at(-48), temp=1.0), reading("b", at(-24), temp=2.0), reading("b")
    )
    build.update_models(warehouse, NOON)
    observe(reading("b", at(-25), NOON, temp=9.0))
    observe(reading("c", at(-26), NOON, temp=5.0))
    build.update_models(warehouse, NOON)

    raw_dfs = [warehouse.raw(endpoint).read() for endpoint in ("current", "forecast")]
    expected = Models(stage_current(raw_dfs[0]), stage_forecast(raw_dfs[1]), NOON)
    for name, model in PUBLISHED_MODELS.items():
        assert collect_sorted_tuples(
            model.read(warehouse), *expected[name].columns
        ) == collect_sorted_tuples(expected[name])
    rewritten_partitions = [
        uri_to_local_path(folder).name
        for folder in DAILY.table(warehouse).superseded_folders()
    ]
    assert rewritten_partitions == ["weather_date=2025-07-02"]


def test_incremental_update_listing_cost_does_not_grow_with_batch_count(
    warehouse, observe
):
    original_names = Location.names

    def count_entries_listed_by_update():
        observe(reading())
        entries = []

        def record_listing(folder, prefix=""):
            entries.extend([folder, *original_names(folder)])
            return original_names(folder, prefix)

        recover_partitions_patch = patch.object(
            warehouse.spark.catalog, "recoverPartitions"
        )
        with patch.object(
            Location, "names", record_listing
        ), recover_partitions_patch as mock_recover:
            build.update_models(warehouse, NOON)
        mock_recover.assert_not_called()
        return len(entries)

    first_load_dir = (
        uri_to_local_path(warehouse.raw("current").location.uri)
        / f"load_id={observe(reading())}"
    )
    build.update_models(warehouse, NOON)
    baseline_count = count_entries_listed_by_update()

    # Simulate 100 batches by copying the first load and the mart's latest version.
    version_dir = (
        uri_to_local_path(DAILY.table(warehouse).location.uri) / "version-000000002"
    )
    for batch_id in range(3, 103):
        shutil.copytree(first_load_dir, first_load_dir.with_name(f"load_id={batch_id}"))
        shutil.copytree(version_dir, version_dir.with_name(f"version-{batch_id:09d}"))
    build.publish_staging(warehouse)
    assert DAILY.table(warehouse).publish() == 102
    assert count_entries_listed_by_update() == baseline_count
    assert collect_sorted_tuples(DAILY.read(warehouse), "snapshot_count") == [(103,)]


def test_extreme_timestamps_load_without_failing_build(lake, lake_root, warehouse):
    overrides = [
        {"dt": -3_000_000_000},
        {"dt": 1_751_544_000_000},
        {"sys.sunrise": 1751 * 10**12},
    ]
    documents = [
        copy_with_overrides(document(name=str(i)), override)
        for i, override in enumerate(overrides)
    ]
    write_lake_files(
        lake_root, [make_lake_file(name=doc["name"], content=doc) for doc in documents]
    )
    for _ in range(2):
        load.load_lake(lake, warehouse)
        build.update_models(warehouse, NOON)
    select_exprs = ("string(weather_date)", "snapshot_count", "isnull(sunrise_utc)")
    expected = [
        ("+57474-03-22", 2, False),
        ("1874-12-07", 2, False),
        ("2025-07-03", 2, True),
    ]
    assert (
        collect_sorted_tuples(DAILY.read(warehouse).selectExpr(*select_exprs))
        == expected
    )


def test_stale_mart_with_ok_status_is_rebuilt_once(spark, warehouse, observe):
    def repair():
        checks = recovery.repair_stale_marts(warehouse, registry, NOON).filter(
            "raw_rows > 0"
        )
        return collect_sorted_tuples(checks, "phase", "status", "rows_behind", "repair")

    registry = make_dataframe(spark, "city_registry", [city("Alder")])
    up_to_date = ("OK", 0, None)
    observe(reading())
    assert repair() == [("after", *up_to_date), ("before", "FAIL", 1, "build_marts")]
    observe(reading(time=at(-1)), reading(time=at(-2)))
    assert repair() == [("after", *up_to_date), ("before", "OK", 2, "build_marts")]
    files_before = read_files_recursively(warehouse.root.uri)
    assert repair() == [("after", *up_to_date), ("before", *up_to_date)]
    assert read_files_recursively(warehouse.root.uri) == files_before


def test_repeated_build_and_catalog_restore_leave_models_unchanged(
    spark, warehouse, observe
):
    observe(reading(), reading())
    build.build_models(warehouse, NOON)
    initial_summary = collect_sorted_tuples(build.describe_models(warehouse))
    build.build_models(warehouse, NOON)
    for model in PUBLISHED_MODELS.values():
        relation_type = "VIEW" if model.name.startswith("stg_") else "TABLE"
        spark.sql(f"DROP {relation_type} {model.full_name(warehouse)}")
    build.restore_catalog(warehouse)
    assert collect_sorted_tuples(build.describe_models(warehouse)) == initial_summary


def test_rebuild_rejects_non_empty_warehouse(captured, warehouse, observe):
    observe(reading())
    with pytest.raises(FileExistsError):
        recovery.rebuild(captured, warehouse, NOON)


def test_repaired_date_is_not_reloaded(lake, lake_root, warehouse, observe):
    observe(reading())
    unloaded_files = [
        make_lake_file(endpoint, time=at(-24)) for endpoint in ("current", "forecast")
    ]
    write_lake_files(lake_root, [make_lake_file(), *unloaded_files])
    columns = (
        "repaired",
        "current_rows_added",
        "forecast_rows_added",
        "daily_rows_after",
    )
    first_report = recovery.repair_unloaded_dates(lake, warehouse)
    assert collect_sorted_tuples(first_report, *columns) == [
        (False, 0, 0, 1),
        (True, 1, 3, 1),
    ]
    assert (
        collect_sorted_tuples(recovery.repair_unloaded_dates(lake, warehouse), *columns)
        == [(False, 0, 0, 1)] * 2
    )


def test_backfill_fills_only_missing_days_and_is_idempotent(spark, warehouse, observe):
    observe(reading())
    hourly_rows = [
        reading(time=at(-1)),
        *[reading(time=at(-24), fetched=at(n), temp=n) for n in (1, 2)],
    ]
    archive_df = make_dataframe(spark, "backfill_weather", hourly_rows)
    assert collect_sorted_tuples(
        recovery.backfill(archive_df, warehouse), "rows_added", "min_temp"
    ) == [(1, 2.0)]
    assert recovery.backfill(archive_df, warehouse).isEmpty()
    assert count_raw_rows(warehouse)[0] == 2


def test_upsert_updates_only_from_newer_fetches_and_is_idempotent(spark, warehouse):
    def merge(*rows):
        changes = maintenance.upsert_latest_records(
            table, make_dataframe(spark, "current_weather", rows)
        )
        return collect_sorted_tuples(changes, "action")

    table = maintenance.latest_records_table(warehouse, "current")
    merge(*[reading(name, fetched=at(1), temp=1.0) for name in "abc"])
    incoming_rows = [
        reading(name, fetched=at(hours)) for hours, name in enumerate("abcd")
    ]
    assert merge(*incoming_rows) == [("inserted",), ("updated",)]
    stored_rows = collect_sorted_tuples(table.read(), "city_name", "temp")
    assert stored_rows == [("a", 1.0), ("b", 1.0), ("c", None), ("d", None)]

    files_before = read_files_recursively(table.location.uri)
    assert (
        merge(*incoming_rows) == []
        and read_files_recursively(table.location.uri) == files_before
    )


def test_upsert_handles_null_names_and_timestamps_and_skips_unchanged_partitions(
    spark, warehouse
):
    def merge(fetch_times, *extra_rows, temp):
        rows = [
            reading(name, temp=temp) | {"ingested_at": time}
            for name, time in fetch_times.items()
        ]
        incoming_df = make_dataframe(
            spark, "forecast_weather", [*rows, *extra_rows] * 2
        )
        return collect_sorted_tuples(
            maintenance.upsert_latest_records(table, incoming_df), "city_name", "action"
        )

    table = maintenance.latest_records_table(warehouse, "forecast")
    previous_day_row = reading("e", at(-24))
    merge(
        {None: at(1), "a": None, "b": None, "c": at(1), "d": at(1)},
        previous_day_row,
        temp=1.0,
    )
    changes = merge(
        {None: at(2), "a": None, "b": at(0), "c": None, "d": at(1)},
        previous_day_row,
        temp=2.0,
    )
    assert changes == [(None, "inserted"), ("a", "inserted"), ("b", "inserted")]
    stored_rows = collect_sorted_tuples(table.read(), "city_name", "temp")
    assert stored_rows == [
        (None, 1.0),
        ("a", 2.0),
        ("b", 2.0),
        ("c", 1.0),
        ("d", 1.0),
        ("e", None),
    ]
    assert [folder[-10:] for folder in table.superseded_folders()] == ["2025-07-03"]


def test_counts_distinct_fetches_for_regular_and_hot_keys(spark):
    counts = {f"town {i}": i % 3 for i in range(1500)} | {"busy": 900, None: 2}
    rows = [
        reading(name, fetched=at(-hours))
        for name in counts
        for hours in range(counts[name])
    ]
    null_timestamp_rows = [
        reading(name) | {"ingested_at": None} for name in counts if counts[name] != 2
    ]
    counts_df = maintenance.count_distinct_fetches(
        make_dataframe(spark, "forecast_weather", [*rows, *null_timestamp_rows] * 2)
    )
    assert dict(collect_sorted_tuples(counts_df, "city_name", "fetch_count")) == counts
    assert counts_df.count() == len(counts)


def test_compaction_copies_each_file_once_and_preserves_content(
    lake, lake_root, warehouse
):
    files = [
        make_lake_file(content="{\r\n\t'é' "),
        make_lake_file(name="Empty", root="owm", content=""),
    ]
    write_lake_files(lake_root, files[:1])
    maintenance.compact_lake(lake, warehouse)
    write_lake_files(lake_root, files[1:])
    files_before = read_files_recursively(lake_root)
    compacted_rows = collect_sorted_tuples(
        maintenance.compact_lake(lake, warehouse).read(), "source_path", "content"
    )
    assert dict(compacted_rows) == files_before == read_files_recursively(lake_root)


def test_invalid_utf8_is_quarantined_and_compacted_unchanged(
    lake, lake_root, warehouse
):
    # This document is deliberately saved in the wrong encoding.
    latin1_bytes = serialize_body(document(name="Málaga")).encode("latin-1")
    write_lake_files(lake_root, [make_lake_file(content=latin1_bytes)])
    load.load_lake(lake, warehouse)
    assert count_raw_rows(warehouse) == [0, 0]
    assert collect_sorted_tuples(warehouse.quarantine.read(), "reason", "content") == [
        ("bad_json", latin1_bytes)
    ]
    assert collect_sorted_tuples(
        maintenance.compact_lake(lake, warehouse).read(), "content"
    ) == [(latin1_bytes,)]


def test_compaction_deduplicates_documents_by_root_priority(lake, lake_root, warehouse):
    for root, expected_root in [
        ("owm", "owm"),
        ("raw/owm", "raw/owm"),
        ("raw/raw/owm", "raw/owm"),
    ]:
        write_lake_files(lake_root, [make_lake_file(root=root, content=root)])
        compacted_df = maintenance.compact_lake(lake, warehouse).read()
        assert collect_sorted_tuples(compacted_df, "storage_key", "content") == [
            (make_lake_path(), expected_root.encode())
        ]
