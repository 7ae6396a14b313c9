"""Tests for data quality checks, health checks and status reports on a persisted warehouse."""

from dataclasses import replace
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skyledger.models import marts
from skyledger.models.published import DAILY
from skyledger.models.staging import stage_current
from skyledger.monitoring import health, quality, queries, status
from skyledger.monitoring.layers import WarehouseLayers
from skyledger.operators.calendar import DateRange
from skyledger.plans.build import build_models
from skyledger.plans.load import load_documents
from skyledger.sources.dataset import read_table, table_path
from skyledger.sources.warehouse import Warehouse
from tests.samples import (
    NOON,
    at,
    city,
    document,
    make_dataframe,
    make_lake_file,
    write_lake_files,
    reading,
    write_dataset,
)
from tests.support import read_json_lines, uri_to_local_path, collect_sorted_tuples

REGISTRY = [city("Alder"), city("New Birch", alias="Old Birch")]


@pytest.fixture
def layers(spark, lake, lake_root, warehouse):
    """Return layers with complete lake data for one date and an empty warehouse."""
    files = [
        make_lake_file(endpoint, name, content=document(endpoint, api_name))
        for name, api_name in [("Alder", "Alder"), ("New Birch", "Old Birch")]
        for endpoint in ("current", "forecast")
    ]
    write_lake_files(lake_root, files)
    registry = make_dataframe(spark, "city_registry", REGISTRY)
    return WarehouseLayers(
        warehouse, lake.listing(), registry, DateRange.last_days(NOON, 1)
    )


def test_missing_tables_fail_health_checks_until_built(layers, lake, warehouse):
    reports = health.check_health(layers, NOON)
    assert collect_sorted_tuples(
        reports["summary"], "stage_order", "repair", "healthy"
    ) == [
        (1, None, False),
        (2, "load", False),
        (3, "build_staging", False),
        (4, "build_marts", False),
    ]
    assert collect_sorted_tuples(reports["freshness"], "status") == [("FAIL",)]
    assert (
        collect_sorted_tuples(reports["absent_cities"], "city")
        == [("Alder",)] * 4 + [("New Birch",)] * 4
    )

    load_documents(lake.documents(), warehouse)
    build_models(warehouse, NOON)
    reports = health.check_health(layers, at(5))
    assert health.is_healthy(reports) and collect_sorted_tuples(
        reports["freshness"], "status"
    ) == [("WARN",)]
    assert (
        collect_sorted_tuples(reports["city_coverage"], "missing_count", "status")
        == [(0, "OK")] * 4
    )
    assert reports["absent_cities"].isEmpty()
    assert (
        collect_sorted_tuples(health.check_city_coverage(layers), "missing_cities")
        == [("-",)] * 4
    )


def test_stage_filter_omits_summary(layers):
    assert list(health.check_health(layers, NOON, "models")) == ["staging", "mart"]
    with pytest.raises(ValueError, match="stage"):
        health.check_health(layers, NOON, "everything")


def test_health_summary_filters_by_stage_and_date(spark, messy_dir):
    result = queries.health_summary(spark, messy_dir, day=at(-120).date(), stage="raw")
    assert collect_sorted_tuples(result) == [("raw", at(-120).date(), "FAIL")]


def test_missing_forecast_table_fails_mart_health_check(spark, tmp_path):
    for table, rows in {
        "city_registry": REGISTRY[:1],
        "current_weather": [reading()],
    }.items():
        make_dataframe(spark, table, rows).write.parquet(
            table_path(str(tmp_path), table)
        )
    assert collect_sorted_tuples(
        queries.health_staging(spark, str(tmp_path), days=1), "status"
    ) == [("OK",)]
    assert collect_sorted_tuples(
        queries.health_mart(spark, str(tmp_path), days=1), "status"
    ) == [("FAIL",)]


def test_corrupt_table_raises_instead_of_reading_as_empty(layers, warehouse):
    partition_dir = (
        uri_to_local_path(warehouse.raw("current").location.uri)
        / "load_id=1"
        / "dt_date=2025-07-03"
    )
    partition_dir.mkdir(parents=True)
    # This file is deliberately corrupt.
    (partition_dir / "part.parquet").write_text("not a Parquet file")
    with pytest.raises((PySparkException, Py4JJavaError), match="part.parquet"):
        health.check_health(layers, NOON, "raw")


def test_freshness_thresholds_are_ninety_minutes_and_one_day(spark):
    observations = make_dataframe(spark, "current_weather", [reading(fetched=NOON)])
    check_times = [
        NOON + timedelta(minutes=minutes) for minutes in (-0.5, 89.99, 90, 1439, 1440)
    ]
    columns = ("minutes_ago", "status", "warning", "days_old")
    assert collect_sorted_tuples(
        health.check_freshness(observations, check_times), *columns
    ) == [
        (0, "OK", None, None),
        (89, "OK", None, None),
        (90, "WARN", "missed_run", None),
        (1439, "WARN", "missed_run", None),
        (1440, "WARN", "stale", 1),
    ]


def test_status_falls_back_to_legacy_mart(spark, layers, warehouse):
    def get_actions():
        matrix = status.build_status_matrix(status.build_city_status(layers), layers)
        return collect_sorted_tuples(status.get_next_actions(matrix, layers), "actions")

    assert get_actions() == [("load",)]
    staged = stage_current(make_dataframe(spark, "current_weather", map(reading, "ab")))
    DAILY.table(warehouse, warehouse.namespaces.legacy_mart).replace(
        marts.build_daily_summary(staged)
    )
    assert get_actions() == [("-",)]


def test_current_mart_takes_precedence_over_legacy_even_if_empty(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, city_registry=REGISTRY, current_weather=[reading()]
    )
    warehouse = Warehouse(spark, data_dir, history=data_dir)
    inputs = [
        read_table(spark, data_dir, table)
        for table in ("lake_listing", "city_registry")
    ]

    def get_mart_status():
        warehouse_status = status.get_warehouse_status(warehouse, *inputs, NOON, days=1)
        matrix = queries.status_matrix(spark, data_dir, days=1)
        assert collect_sorted_tuples(
            warehouse_status, "mart_cities"
        ) == collect_sorted_tuples(matrix, "mart_cities")
        return collect_sorted_tuples(
            warehouse_status, "mart_source", "mart_cities", "actions"
        )

    with pytest.raises(FileNotFoundError):
        get_mart_status()
    daily = marts.build_daily_summary(
        stage_current(make_dataframe(spark, "current_weather", map(reading, "abc")))
    )
    DAILY.table(warehouse, warehouse.namespaces.legacy_mart).replace(daily)
    assert get_mart_status() == [("legacy", 3, "-")]
    DAILY.table(warehouse).replace(daily.limit(0))
    assert get_mart_status() == [("current", 0, "extract, transform")]


def test_status_json_lists_all_layers_and_report_checks_only_selected_backend(
    layers, warehouse
):
    city_status = status.build_city_status(layers).checkpoint()
    records = status.build_json_records(
        city_status, status.build_status_matrix(city_status, layers)
    )
    (record,) = read_json_lines(warehouse.write_report("status", NOON, records))
    assert record["local_forecast_cities"] == ["alder", "new_birch"]
    assert (record["mart_cities"], record["raw_rows"], record["local_ok"]) == (
        [],
        0,
        True,
    )
    report = status.build_status_report(city_status, layers, "local")
    assert collect_sorted_tuples(report, "bucket_status", "missing_cities") == [
        ("n/a", "alder, new_birch")
    ]


def test_suite_runs_all_data_tests_and_only_not_null_fails_on_nulls(spark):
    values = [("a", -20.0), ("a", 55.0), ("b", 55.01), (None, None), (None, None)]
    df = spark.createDataFrame(values, "name string, temp double")
    tests = [
        *quality.not_null("name"),
        quality.Unique("name"),
        quality.accepted_values("name", ["a", "b"]),
        quality.in_range("temp"),
        replace(quality.in_range("temp", -30, 60), name="wide"),
    ]
    results = quality.run_suite({"things": df}, {"things": tests})
    expected_failures = {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 0,
        "in_range": 1,
        "wide": 0,
    }
    assert (
        dict(collect_sorted_tuples(results, "test_name", "failures"))
        == expected_failures
    )
    quality.raise_if_failed(results.filter("passed"))
    with pytest.raises(quality.DataTestError, match=r"things.name unique \(1\)"):
        quality.raise_if_failed(results)


def test_strict_suite_raises_only_on_failure(spark, messy_dir, empty_dir):
    assert queries.quality_suite(spark, empty_dir, strict=True).count() == 20
    with pytest.raises(
        quality.DataTestError, match="stg_current_weather.temp_c not_null"
    ):
        queries.quality_suite(spark, messy_dir, strict=True)


def test_range_check_accepts_custom_model_column_and_bounds(spark, messy_dir):
    failures = queries.temperature_failures(
        spark, messy_dir, ["city_weather_daily"], "max_temp_c", low=0, high=38
    )
    failed_rows = collect_sorted_tuples(failures, "max_temp_c", "side")
    assert failed_rows and all(
        side == ("low" if temp < 0 else "high") for temp, side in failed_rows
    )
    assert not any(0 <= temp <= 38 for temp, _ in failed_rows)
