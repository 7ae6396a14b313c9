"""Tests for landing, listing and reading documents in the file-based data lake."""

import json
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest
from pyarrow import fs

from skyledger.ingest.extraction import assess
from skyledger.ingest.registry import (
    UnknownCityError,
    build_default_registry,
    describe_cities,
)
from skyledger.plans import extract, queries
from skyledger.sources import file_tasks
from skyledger.sources.dataset import read_table
from skyledger.sources.lake import CapturedLake
from skyledger.statements import build_statement
from tests.messy import SKEWED_CITY, generate_messy_tables
from tests.samples import (
    NOON,
    at,
    city,
    current_body,
    make_dataframe,
    make_full_run_responses,
    make_lake_file,
    make_lake_path,
    write_lake_files,
    response,
)
from tests.support import (
    read_files_recursively,
    read_json_lines,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def land(spark, lake, warehouse):
    def land_responses(rows, cities):
        responses = make_dataframe(spark, "api_responses", rows)
        registry = make_dataframe(spark, "city_registry", cities)
        return extract.land(
            assess(responses, registry), responses, registry, lake, warehouse
        )

    return land_responses


@pytest.fixture
def run_manual(spark, lake):
    def run(rows, **options):
        registry = make_dataframe(spark, "city_registry", map(city, "ABC"))
        return extract.run_manual(
            make_dataframe(spark, "api_responses", rows), registry, lake, **options
        )

    return run


def test_landed_document_contains_full_body_and_registry_name(land, lake_root):
    body = current_body("Old") | {"unknown": {"ünï": ["🌩", None, 1.0]}}
    assert (
        land(
            [response("Old", body=body, after=0.25)], [city('New "Town"', alias="Old")]
        )
        == 1
    )
    ((path, content),) = read_files_recursively(lake_root).items()
    assert path == make_lake_path("current", 'New "Town"')
    assert "🌩" in content.decode() and "1.0]" in content.decode()
    fetched_at = "2025-07-03T12:00:00.250000+00:00"
    metadata = {"ingested_at": fetched_at, "pipeline_city_query": 'New "Town"'}
    assert json.loads(content) == body | metadata


def test_landing_overwrites_existing_ingestion_metadata(land, lake_root):
    body = current_body() | {
        "pipeline_city_query": "Elsewhere",
        "ü": None,
        "text": '[1, "é"]',
    }
    land([response(body=body)], [city("Alder")])
    (content,) = read_files_recursively(lake_root).values()
    metadata = {
        "ingested_at": "2025-07-03T12:00:01.000000+00:00",
        "pipeline_city_query": "Alder",
    }
    assert b"Elsewhere" not in content and json.loads(content) == body | metadata


def test_landing_is_idempotent_and_keeps_latest_response_per_second(
    land, lake_root, warehouse
):
    rows = [
        response(after=0.9, body=current_body(temp=2)),
        response(after=0.1, body=current_body(temp=1)),
        response(http_status=503),
        response("Unlisted"),
    ]
    land(rows, [city("Alder")])
    files = read_files_recursively(lake_root)
    land(rows, [city("Alder")])
    assert read_files_recursively(lake_root) == files
    assert [json.loads(content)["main"]["temp"] for content in files.values()] == [2]
    rejected = collect_sorted_tuples(warehouse.refusals.read(), "city", "verdict")
    assert rejected == [(None, "unregistered_city"), ("Alder", "http_error")]


def test_city_name_cannot_cause_path_traversal(land, lake, lake_root):
    name = "../../a%2f b"
    land([response(name, after=0)], [city(name)])
    assert [path.count("/") for path in read_files_recursively(lake_root)] == [8]
    assert collect_sorted_tuples(lake.listing(), "file_path") == [
        (make_lake_path("current", name),)
    ]


def test_city_name_exceeding_filename_limit_round_trips(land, lake):
    name = "Ünter-/Über 🌩 50% " * 20
    land([response(name, after=0)], [city(name)])
    assert collect_sorted_tuples(lake.documents(NOON.date()), "file_path") == [
        (make_lake_path("current", name),)
    ]


def test_bucket_objects_are_written_and_read_in_order(tmp_path):
    local_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    mock_bucket = Mock(wraps=local_fs, base_fs=Mock(type_name="s3"))
    names = [f"{i}.json" for i in range(300)]
    batch = pa.record_batch(
        {"location": names, "document": [f"é {name}" for name in names]}
    )
    with patch.object(file_tasks, "open_root", return_value=mock_bucket):
        write_result = pa.Table.from_batches(
            file_tasks.write_files("s3a://made-up", [batch])
        )
        read_result = pa.Table.from_batches(
            file_tasks.read_files("s3a://made-up", [batch])
        )
    assert sum(write_result["files"].to_pylist()) == 300
    assert read_result["content"] == read_result["document"].cast(pa.binary())
    mock_bucket.move.assert_not_called()


def test_missing_root_returns_no_documents(lake):
    assert lake.documents().isEmpty()


@pytest.mark.parametrize("day", [None, NOON.date()])
def test_folder_lake_and_captured_lake_return_same_documents(
    spark, lake, lake_root, day
):
    files = generate_messy_tables()["lake_files"]
    write_lake_files(lake_root, files)
    captured_docs = CapturedLake(make_dataframe(spark, "lake_files", files)).documents(
        day
    )
    assert collect_sorted_tuples(
        lake.documents(day), *captured_docs.columns
    ) == collect_sorted_tuples(captured_docs)


def test_read_partition_count_scales_with_file_count(lake, lake_root):
    write_lake_files(lake_root, [make_lake_file(name=str(i)) for i in range(21)])
    with patch("skyledger.sources.lake.FILES_PER_TASK", 4):
        assert lake.documents().rdd.getNumPartitions() == 6


def test_listing_includes_only_requested_dates(lake, lake_root):
    write_lake_files(
        lake_root, [make_lake_file(time=at(hours)) for hours in (0, -24, -24 * 30)]
    )
    assert collect_sorted_tuples(
        lake.listing([NOON.date()]), "file_path", "backend"
    ) == [(make_lake_path(), "local")]


def test_manual_run_lands_only_reported_keys(run_manual, lake_root, warehouse):
    rows = make_full_run_responses("ABC", kind="manual")
    rows += [response("B", "current", kind="manual", after=2, http_status=404)]
    rows += [response("C", "forecast", kind="manual", after=2, body="{}")]
    runs = run_manual(rows)
    runs.raise_if_failed()

    outcomes = runs.outcomes.collect()
    keys = {
        key for row in outcomes for key in (row.current_key, row.forecast_key) if key
    }
    assert set(read_files_recursively(lake_root)) == keys and len(keys) == 3
    (record,) = read_json_lines(runs.write_report(warehouse, NOON))
    assert (record["run_id"], record["failed"]) == ("weather_run_20250703T120000Z", 2)
    expected_errors = [None, "HTTP 404: http_error", "Validation failed: missing_keys"]
    assert [result["error"] for result in record["results"]] == expected_errors


def test_manual_run_fails_only_if_all_cities_fail(run_manual, lake_root):
    rows = [*make_full_run_responses("A", kind="manual"), response("B", kind="manual")]
    runs = run_manual(rows, city="b", dry_run=True)
    assert collect_sorted_tuples(runs.outcomes, "city", "error") == [
        ("B", "no_response")
    ]
    assert not lake_root.exists()
    with pytest.raises(extract.ExtractionError):
        runs.raise_if_failed()


def test_single_city_dry_run_returns_every_response(spark, messy_dir):
    sql = f"FROM ({build_statement('city_verdicts')}) WHERE city = '{SKEWED_CITY}' ORDER BY response_id"
    expected = run_sql(sql, messy_dir).to_pylist()
    actual = sorted(queries.single_city_dry_run(spark, messy_dir).collect())
    assert len({row.verdict for row in actual}) > 2
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:-1] == tuple(expected_row[column] for column in row.__fields__[:-1])
        fetched_at = (
            f"{expected_row['fetched_at'].isoformat(timespec='microseconds')}+00:00"
        )
        metadata = {"ingested_at": fetched_at, "pipeline_city_query": SKEWED_CITY}
        expected_doc = (
            json.loads(expected_row["body"]) | metadata if row.verdict == "ok" else None
        )
        assert (row.document and json.loads(row.document)) == expected_doc


@pytest.mark.parametrize("name", ["Nowhere", " Alder", ""])
def test_preview_rejects_unregistered_city(spark, messy_dir, name):
    responses = read_table(spark, messy_dir, "api_responses")
    with pytest.raises(UnknownCityError):
        extract.preview_city(
            responses, read_table(spark, messy_dir, "city_registry"), name
        )


def test_default_registry_uses_alias_for_lookup_key_and_name_for_slug(spark):
    cities = collect_sorted_tuples(
        describe_cities(build_default_registry(spark)), "city_slug", "lookup_key"
    )
    assert len(cities) == 10 and ("prayagraj", "Allahabad,IN") in cities
