"""Tests for column expressions: rounding, timestamps, text, paths and weather formulas."""

import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions import numbers, paths, text, times, weather
from skyledger.operators.calendar import DateRange
from tests.support import collect_sorted_tuples


@pytest.fixture
def apply(spark):
    """Provide a function that evaluates a column expression for each input, preserving order."""

    def evaluate(expression, inputs, data_type="string"):
        df = spark.createDataFrame(enumerate(inputs), f"place int, value {data_type}")
        return [
            result
            for _, result in collect_sorted_tuples(
                df, "place", expression(F.col("value"))
            )
        ]

    return evaluate


def round_half_up(value, places):
    return float(Decimal(value).quantize(Decimal(10) ** -places, ROUND_HALF_UP))


@pytest.mark.parametrize("places", [2, 4])
def test_rounding_matches_decimal_half_up(apply, places):
    rng = random.Random(1)
    values = [1.005, -1.005, 2.675, -0.004, 12.34565]
    values += [round(rng.uniform(-180, 180), rng.randint(0, 6)) for _ in range(500)]
    results = apply(
        lambda _: F.expr(numbers.rounded_sql("value", places)), values, "double"
    )
    assert results == [round_half_up(repr(value), places) for value in values]


@pytest.mark.parametrize(
    ("digits", "mean"),
    [
        (2, lambda: numbers.rounded_mean("value", 2)),
        (3, lambda: numbers.mean_hundredths("value") / 100),
    ],
)
def test_means_are_exact_regardless_of_partitioning(spark, digits, mean):
    rng = random.Random(2)
    groups = [
        [round(rng.uniform(-1, 1), digits) for _ in range(2 + n % 3)]
        for n in range(400)
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    grouped = (
        spark.createDataFrame(rows, "key int, value double")
        .repartition(7)
        .groupBy("key")
    )
    exact_means = [
        sum(Decimal(repr(value)) for value in values) / len(values) for values in groups
    ]
    assert collect_sorted_tuples(grouped.agg(mean())) == [
        (key, round_half_up(m, 2)) for key, m in enumerate(exact_means)
    ]


def test_parse_iso_accepts_only_valid_iso_timestamps(apply):
    timestamp = datetime(2025, 7, 2, 6, 3, tzinfo=UTC)
    expected = {
        "2025-07-02T06:03:00+00:00": timestamp,
        "2025-07-02T06:03:00.482100+00:00": timestamp.replace(microsecond=482100),
        "2025-07-02T11:33:00+05:30": timestamp,
        "2025-07-02 06:03Z": timestamp,
        "2025-07-02T06:03:00": timestamp,
        "2025": None,
        "2025-02-30T06:03:00Z": None,
        "now": None,
        "": None,
    }
    assert apply(times.parse_iso, expected) == list(expected.values())


def test_naive_datetime_is_treated_as_utc():
    india_time = datetime(1970, 1, 1, 5, 31, tzinfo=timezone(timedelta(hours=5.5)))
    assert (
        times.epoch_seconds(india_time)
        == times.epoch_seconds(datetime(1970, 1, 1, 0, 1))
        == 60
    )


def test_slug_only_lowercases_and_replaces_spaces(apply):
    names = ["New Delhi", " Øvre  Dal", "D'Él-St. X"]
    assert apply(text.slug, names) == ["new_delhi", "_øvre__dal", "d'él-st._x"]


def test_empty_or_null_list_is_formatted_as_dash(apply):
    assert apply(text.listed, [["a", "b"], [], None], "array<string>") == [
        "a, b",
        "-",
        "-",
    ]


def test_storage_key_includes_endpoint_city_and_timestamp(apply):
    written_at = times.instant(datetime(2026, 6, 4, 10, 30, 0, 999_999))
    keys = apply(
        lambda city: paths.storage_key(F.lit("current"), city, written_at), ["New Elm"]
    )
    assert keys == [
        "raw/owm/current/city=new_elm/year=2026/month=06/day=04/hour=10/"
        "new_elm_20260604T103000Z.json"
    ]


def test_partition_dates_must_be_valid_and_zero_padded(apply):
    partitions = [
        "year=2025/month=07/day=03",
        "day=03/year=2025/month=07",
        "year=2025/month=7/day=03",
        "year=2025/month=02/day=30",
        "year=2025/month=07/day=031",
        "year=2025",
    ]
    file_paths = [f"raw/owm/current/{partition}/a.json" for partition in partitions]
    assert apply(paths.write_date_of, file_paths) == [date(2025, 7, 3)] + [None] * 5
    assert (
        apply(paths.folder_date_of, file_paths) == [date(2025, 7, 3)] * 2 + [None] * 4
    )


def test_heat_index(apply):
    temps = [38.5, -237.7, None]
    results = apply(lambda temp: weather.heat_index(temp, F.lit(22)), temps, "double")
    assert results == [39.42, None, None]


def test_daylight_counts_whole_minutes_and_has_no_cap(apply):
    def compute_daylight(sunset):
        return weather.daylight_hours(
            F.timestamp_seconds(F.lit(30)), F.timestamp_seconds(sunset)
        )

    assert apply(compute_daylight, [89, 90, 136_516], "bigint") == [0.0, 0.02, 37.9]


def test_percentages_round_half_up(apply):
    assert apply(weather.percent, [0.1235, 0.0005, 1.0, None], "double") == [
        12.4,
        0.1,
        100.0,
        None,
    ]


def test_last_days_ends_on_as_of_date_and_rejects_empty_range():
    as_of = datetime(2025, 3, 1, 23, 59)
    assert list(DateRange.last_days(as_of, 2)) == [date(2025, 2, 28), date(2025, 3, 1)]
    with pytest.raises(ValueError, match="holds no date"):
        DateRange.last_days(as_of, 0)
