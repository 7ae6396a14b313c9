"""Tests for table storage and catalog registration."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.sources import catalog
from skyledger.sources.folders import Location
from skyledger.sources.tables import AppendOnlyTable, VersionedTable
from skyledger.sources.warehouse import Namespaces, Warehouse
from tests.samples import NOON, at, make_dataframe, reading, write_dataset
from tests.support import (
    read_files_recursively,
    uri_to_local_path,
    collect_sorted_tuples,
)

COLUMNS = {"name": "string", "day": "date"}
MONDAY = date(2025, 6, 30)
TUESDAY = date(2025, 7, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "name string, day date"
    ).coalesce(1)


@pytest.fixture
def location(spark, tmp_path, warehouse):
    table_dir = tmp_path / "it's a folder" / warehouse.namespaces.mart / "things"
    return Location(spark, str(table_dir)).absolute()


def test_append_is_idempotent_per_load_id(location, rows):
    table = AppendOnlyTable(location, COLUMNS, ("day",))
    assert not table.exists() and table.read().isEmpty()
    for load_id in ("first", "first", None):
        table.append(rows(("a", MONDAY)), load_id)
    assert collect_sorted_tuples(table.read()) == [("a", MONDAY)] * 2
    assert table.dates_of_load("first") == ["2025-06-30"]


def test_failed_append_leaves_no_rows_and_can_be_retried(location, rows):
    table = AppendOnlyTable(location, COLUMNS)
    failing_df = rows(("a", MONDAY)).withColumn(
        "name", F.raise_error(F.lit("lost")).cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.append(failing_df, "load")
    assert table.read().isEmpty()
    table.append(rows(("a", MONDAY)), "load")
    assert collect_sorted_tuples(table.read()) == [("a", MONDAY)]


def test_replace_partitions_preserves_existing_files(location, rows):
    table = VersionedTable(location, COLUMNS, ("day",))
    table.replace(rows(("a", MONDAY), ("b", TUESDAY)))
    files_before = read_files_recursively(location.uri)
    table.replace_partitions(rows(("c", TUESDAY)), "batch-1")
    table.replace_partitions(rows(("again", TUESDAY)), "batch-1")

    assert collect_sorted_tuples(table.read()) == [("a", MONDAY), ("c", TUESDAY)]
    assert collect_sorted_tuples(table.read_partitions([TUESDAY, date.max])) == [
        ("c", TUESDAY)
    ]
    assert files_before.items() <= read_files_recursively(location.uri).items()
    assert table.superseded_folders() == [
        f"{location.uri}/version-000000001/day=2025-07-01"
    ]


def test_replace_drops_stale_partitions(location, rows):
    table = VersionedTable(location, COLUMNS, ("day",))
    table.replace(rows(("a", MONDAY)))
    table.replace(rows())
    assert table.exists() and table.read().isEmpty()


def test_upsert_replaces_rows_by_key_in_affected_partitions(spark, location):
    table = VersionedTable(
        location, {"name": "string", "part": "int", "size": "int"}, ("part",)
    )
    for values in (
        [("a", 0, 1), ("b", 1, 1), ("c", 1, 1)],
        [("b", 1, None), ("d", 2, 2)],
    ):
        table.upsert(
            spark.createDataFrame(values, "name string, part int, size int"), ["name"]
        )
    assert collect_sorted_tuples(table.read()) == [
        ("a", 0, 1),
        ("b", 1, None),
        ("c", 1, 1),
        ("d", 2, 2),
    ]
    assert table.superseded_folders() == [f"{location.uri}/version-000000001/part=1"]


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_all_days_remain_readable_during_replace(spark, location, rows, partition_by):
    table = VersionedTable(location, COLUMNS, partition_by)
    table.replace(rows(("old", MONDAY), ("old", TUESDAY)))
    original_sql, snapshots = spark.sql, []

    def run_sql_and_snapshot(*args):
        result = original_sql(*args)
        snapshots.append(
            collect_sorted_tuples(spark.newSession().table(table.full_name), "day")
        )
        return result

    with patch.object(spark, "sql", run_sql_and_snapshot):
        table.replace(rows(("new", MONDAY), ("new", TUESDAY)))
    assert snapshots and all(days == [(MONDAY,), (TUESDAY,)] for days in snapshots)
    assert collect_sorted_tuples(spark.table(table.full_name), "name") == [("new",)] * 2


def test_read_recovers_from_stale_or_missing_catalog_entry(spark, location, rows):
    table = VersionedTable(location, COLUMNS, ("day",))
    table.replace(rows(("gone", date.min)))
    table.replace(rows(("a", MONDAY), ("b", TUESDAY)))
    with patch.object(catalog, "move_partitions", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.replace_partitions(rows(("c", TUESDAY)))
    assert collect_sorted_tuples(table.read()) == [("a", MONDAY), ("c", TUESDAY)]
    spark.sql(f"DROP TABLE {table.full_name}")
    assert collect_sorted_tuples(table.read()) == [("a", MONDAY), ("c", TUESDAY)]


def test_reading_table_with_same_name_does_not_modify_catalog(spark, location, rows):
    other_location = (
        location.parent.parent / "copy" / location.parent.name / location.name
    )
    first, second = (
        VersionedTable(loc, COLUMNS, ("day",)) for loc in (location, other_location)
    )
    first.replace(rows(("old", MONDAY), ("first", TUESDAY)))
    first.replace_partitions(rows(("first", MONDAY)))
    second.replace(rows(("second", MONDAY)))
    assert collect_sorted_tuples(first.read()) == [
        ("first", MONDAY),
        ("first", TUESDAY),
    ]
    assert collect_sorted_tuples(spark.table(first.full_name)) == [("second", MONDAY)]


def test_publish_registers_existing_and_new_loads(spark, location, rows):
    table = AppendOnlyTable(location, COLUMNS, ("day",))
    table.append(rows(("a", MONDAY)))
    table_name = table.publish([])
    assert spark.table(table_name).count() == 1
    table.publish([table.append(rows(("b", MONDAY), ("c", TUESDAY)))])
    assert collect_sorted_tuples(
        spark.table(table_name), *COLUMNS
    ) == collect_sorted_tuples(table.read())


def test_register_table_does_not_overwrite_unrelated_table(
    spark, warehouse, location, rows
):
    table_name = f"{warehouse.namespaces.mart}.things"
    catalog.create_namespace(warehouse.root / warehouse.namespaces.mart)
    rows(("mine", MONDAY)).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="left alone"):
        catalog.register_table(table_name, location, COLUMNS)
    assert spark.table(table_name).count() == 1


def test_raw_table_is_partitioned_by_date_and_sorted_by_city(spark, warehouse):
    table = warehouse.raw("current")
    readings = [reading(city, at(hours)) for city in "cab" for hours in (-24, 0)]
    table.append(make_dataframe(spark, "current_weather", readings), "one")
    partitions = sorted(
        uri_to_local_path(table.location.uri).glob("load_id=one/dt_date=*")
    )
    assert [path.name for path in partitions] == [
        "dt_date=2025-07-02",
        "dt_date=2025-07-03",
    ]
    assert [
        row.city_name for row in spark.read.parquet(str(partitions[0])).collect()
    ] == list("abc")


def test_history_is_read_in_place_and_left_unchanged(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, current_weather=[reading("old"), reading("older", at(-24))]
    )
    files_before = read_files_recursively(data_dir)
    table = Warehouse.scratch(spark, "test", history=data_dir).raw("current")
    table.append(make_dataframe(spark, "current_weather", [reading("new")]))
    assert collect_sorted_tuples(table.read_days([NOON.date()]), "city_name") == [
        ("new",),
        ("old",),
    ]
    assert read_files_recursively(data_dir) == files_before


def test_custom_namespace_is_trimmed_and_not_prefixed():
    assert Namespaces(mart="  boards ").mart == "boards"
    with pytest.raises(ValueError, match="namespace"):
        Namespaces(mart="a; b")
