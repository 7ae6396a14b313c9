"""Check that estimates stay within their error bounds, even when sketches reach capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from skyledger.analytics import countries
from skyledger.monitoring.audits import estimate_coverage
from tests.samples import at, make_dataframe, reading


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    edge_case_rows = [
        reading("", at(-24 * 20), country="XC", temp=-90.0, weather_main="")
    ]
    return edge_case_rows * 3 + [
        reading(
            f"city {rng.randrange(30_000)}",
            at(rng.choice([-24 * 7, -24 * 6, -1, 0])),
            country=rng.choice(["XA", "XA", None]),
            temp=rng.choice([None, 20.0, rng.gauss(20, 9), rng.gauss(5, 2)]),
            weather_main=rng.choice(
                [None, "Rain", "rain", f"kind {rng.randrange(5000)}"]
            ),
        )
        for _ in range(60_000)
    ]


@pytest.fixture(scope="module")
def observations(spark, rows):
    return make_dataframe(spark, "current_weather", rows).repartition(5)


def group_by_country_day(rows, column):
    groups = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            groups[row["country"], row["dt_utc"].date()].append(row[column])
    return groups


def test_estimated_dominant_weather_is_within_one_percent(observations, rows):
    groups = group_by_country_day(rows, "weather_main")
    result = countries.estimate_dominant_weather(observations)
    for country, day, size, category, estimate in result.collect():
        counts = Counter(groups.pop((country, day)))
        assert size == counts.total() and category in counts
        assert max(counts.values()) - counts[category] <= size / 100
        assert abs(estimate - counts[category]) <= size / 100
    assert not groups


def test_estimated_percentiles_are_observed_values_within_rank_tolerance(
    observations, rows
):
    groups = group_by_country_day(rows, "temp")
    for country, day, size, *estimates in countries.estimate_temperature_percentiles(
        observations
    ).collect():
        temps = sorted(groups.pop((country, day)))
        tolerance = size / 100 + 1
        assert size == len(temps) and estimates == sorted(estimates)
        for quantile, estimate in zip(countries.PERCENTILES.values(), estimates):
            min_rank = bisect_left(temps, estimate) + 1
            max_rank = bisect_right(temps, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )
    assert not groups


def test_estimated_counts_are_within_five_percent(observations, rows):
    keys_by_day = defaultdict(list)
    for row in rows:
        keys_by_day[row["dt_utc"].date()].append((row["city_name"], row["dt"]))
    result = estimate_coverage({"current_weather": observations}).collect()
    assert {row.data_date: row.row_count for row in result} == {
        day: len(keys_by_day[day]) for day in keys_by_day
    }
    for _, day, _, *estimates in result:
        weekly_cities = {
            name
            for offset in range(7)
            for name, _ in keys_by_day[day - timedelta(days=offset)]
        }
        exact_counts = [
            len({name for name, _ in keys_by_day[day]}),
            len(set(keys_by_day[day])),
            len(weekly_cities),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)
