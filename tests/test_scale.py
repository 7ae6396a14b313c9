"""What keeps the queries fast on large data: pruned scans, few shuffles, no need to broadcast."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger.analytics import forecasts
from skyledger.analytics import queries as analytics
from skyledger.ingest import queries as ingest
from skyledger.models import marts
from skyledger.models import queries as models
from skyledger.models.published import STAGING_VIEWS
from skyledger.monitoring import queries as monitoring
from skyledger.operators import skew
from skyledger.plans import build
from skyledger.plans import queries as plans
from tests.samples import NOON, at, make_dataframe, reading
from tests.support import assert_matches_statement, get_physical_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (models.stg_current_weather, 0),
        (models.city_weather_daily, 1),
        (models.latest_per_city, 1),
        (ingest.lake_inventory, 1),
        (analytics.approx_temperature_percentiles, 1),
    ],
)
def test_simple_queries_shuffle_at_most_once_and_stay_in_the_jvm(
    spark, messy_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, messy_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert "Python" not in plan and "Arrow" not in plan


def test_the_latest_row_is_chosen_before_the_shuffle(spark, messy_dir):
    assert "row_number(), 1, Partial" in get_physical_plan(
        models.latest_per_city(spark, messy_dir)
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (models.forecast_next24h, "GreaterThanOrEqual(dt,1751544000)"),
        (monitoring.health_raw, "GreaterThanOrEqual(dt_utc,"),
        (monitoring.health_staging, "GreaterThanOrEqual(dt,1751328000)"),
        (analytics.heat_spells, "GreaterThanOrEqual(temp,35.0)"),
        (plans.single_city_dry_run, "EqualTo(lookup_key,Port Velmuth,XA)"),
    ],
)
def test_filters_reach_the_scan(spark, messy_dir, query, pushed):
    assert pushed in get_physical_plan(query(spark, messy_dir))


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (ingest.lake_file_discovery, "content"),
        (ingest.request_usage, "body"),
        (models.city_weather_daily, "weather_desc"),
        (analytics.forecast_revisions, "weather_desc"),
    ],
)
def test_unused_columns_are_not_read(spark, messy_dir, query, column):
    schemas = re.findall("ReadSchema: .*", get_physical_plan(query(spark, messy_dir)))
    assert schemas and not any(column in schema for schema in schemas)


def test_a_filter_on_the_verdict_parses_nothing_again(spark, messy_dir):
    judged = ingest.validate_forecast(spark, messy_dir)
    filtered = judged.filter(F.col("verdict") == "ok")
    assert get_physical_plan(filtered).count("from_json") == get_physical_plan(
        judged
    ).count("from_json")


def test_the_horizon_skips_partitions_of_the_stored_table(spark, warehouse):
    warehouse.raw("forecast").append(
        make_dataframe(spark, "forecast_weather", [reading()])
    )
    build.publish_staging(warehouse)
    horizon = marts.filter_forecast_horizon(
        STAGING_VIEWS["forecast"].read(warehouse), NOON
    )
    assert re.search(
        r"PartitionFilters: .*dt_date#\d+ >= 2025-07-03", get_physical_plan(horizon)
    )


def count_shuffles_with_column(plans, column):
    """How many shuffles in the plans carry a column."""
    inputs = re.findall(r"^\(\d+\) Exchange\nInput .*", "\n".join(plans), re.MULTILINE)
    return sum(bool(re.search(rf"\b{column}#", line)) for line in inputs)


@pytest.fixture
def plans_of(spark, messy_dir):
    """The plans of a query's writes and of its result, as on data too large to be spread."""

    def run(query):
        found, write = [], DataFrameWriter.parquet

        def note_and_write(writer, *arguments, **options):
            found.append(get_physical_plan(writer._df))
            write(writer, *arguments, **options)

        with (
            patch.object(skew, "_SMALLEST_SPLIT_BYTES", 0),
            patch.object(DataFrameWriter, "parquet", note_and_write),
        ):
            result = query(spark, messy_dir)
        return [*found, get_physical_plan(result)]

    return run


@pytest.mark.parametrize(
    "query", [plans.load_one_date, plans.load_totals, plans.ingest_rehearsal]
)
def test_no_document_is_shuffled_or_cached(plans_of, query):
    found = plans_of(query)
    assert [
        count_shuffles_with_column(found, column)
        for column in ("content", "body", "document")
    ] == [0, 0, 0]
    assert "InMemoryTableScan" not in "".join(found)


def test_whole_rows_are_shuffled_once_to_be_verified_or_ranked(
    plans_of, without_broadcasts
):
    assert (
        count_shuffles_with_column(
            plans_of(analytics.rain_probability_reliability), "pop"
        )
        == 1
    )
    assert (
        count_shuffles_with_column(
            plans_of(models.city_comparison)[-1:], "weather_icon"
        )
        == 1
    )


def test_a_merge_rewrites_its_dates_in_one_shuffle(plans_of, without_broadcasts):
    *_, rewrite, _ = plans_of(plans.latest_forecast_upsert)
    assert (
        count_shuffles_with_column([rewrite], "weather_desc") == 1
        and "Join" not in rewrite
    )


def test_revisions_shuffle_once_and_split_only_a_hot_time_by_day(spark):
    def plan(rows):
        return get_physical_plan(
            forecasts.compute_revisions(make_dataframe(spark, "forecast_weather", rows))
        )

    even = [reading(f"town {number}", temp=1.0) for number in range(2000)]
    assert count_shuffles_with_column([plan(even)], "city_name") == 1
    busy = [reading("busy", fetched=at(-hours), temp=1.0) for hours in range(500)]
    assert re.search(
        r"hashpartitioning\(city_name#\d+, dt#\d+L, day#", plan([*even, *busy])
    )


def test_the_health_check_counts_each_layer_once(plans_of):
    found = "".join(plans_of(monitoring.health_summary))
    assert found.count("GreaterThanOrEqual(dt_utc,") == 2
    assert found.count("GreaterThanOrEqual(dt,1751328000)") == 2


def test_the_plan_of_the_fill_does_not_grow_with_its_rounds(plans_of):
    final = plans_of(analytics.missing_temperature_fill)[-1]
    assert len(re.findall(r"^\(\d+\) Scan", final, re.MULTILINE)) == 2


def test_results_are_the_same_when_nothing_can_be_broadcast(
    spark, messy_dir, without_broadcasts
):
    def check(query):
        result = query(spark, messy_dir)
        assert "Broadcast" not in get_physical_plan(result)
        assert_matches_statement(result, query.__name__, messy_dir)

    salted = [
        analytics.missing_temperature_fill,
        analytics.heat_regions,
        analytics.neighbour_temperature_check,
        analytics.forecast_accuracy_by_lead,
        analytics.five_day_outlook,
        plans.run_summary,
        plans.extract_to_lake,
        plans.load_totals,
        ingest.city_lookup_keys,
        models.mart_ordering,
        models.forecast_next24h,
        models.weather_combined,
        monitoring.city_name_variants,
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(check, salted))
