"""Edge-case tests for the analytics queries, with hand-calculated expected results."""

import math

from pytest import approx, mark

from skyledger.analytics import queries
from tests.samples import SECOND, at, day, reading


def test_local_date_uses_longitude_offset_rounded_to_nearest_hour(ask):
    before_midnight = at(-13)
    rows = [
        reading("east", before_midnight, lon=7.5, temp=1.0),
        reading("near", before_midnight, lon=7.49, temp=2.0),
        reading("west", at(-12), lon=-7.51),
        reading("unplaced", at(-12), temp=9.0, humidity=10),
        reading(
            "unplaced", at(-12), at(0), temp=3.0, temp_min=1.0, sunrise=0, sunset=5400
        ),
        reading("unplaced", at(0), temp=4.0, temp_max=6.0, sunrise=7, sunset=7),
    ]
    assert ask(queries.local_day_summary, current_weather=rows * 2) == [
        ("east", day(0), 1, 1.0, None, None, None, None),
        ("near", day(-1), 1, 2.0, None, None, None, None),
        ("unplaced", day(0), 2, 3.5, 1.0, 6.0, None, 1.5),
        ("west", day(-1), 1, None, None, None, None, None),
    ]


def test_trends_use_seven_day_window_and_ties_are_not_record_highs(ask):
    temps = {-7: [10.0], -6: [10.0, 10.01], -1: [10.01], 0: [-0.005], -2: [None]}
    rows = [
        reading(time=at(24 * days + hours), temp=t)
        for days in temps
        for hours, t in enumerate(temps[days])
    ]
    assert ask(queries.temperature_trends, current_weather=rows) == [
        ("Alder", day(-7), 10.0, None, 1, 10.0, False),
        ("Alder", day(-6), 10.01, 0.01, 2, 10.01, True),
        ("Alder", day(-1), 10.01, None, 3, 10.01, False),
        ("Alder", day(0), -0.01, -10.02, 3, 6.67, False),
    ]


def test_hourly_series_interpolates_gaps_of_at_most_seven_hours(ask):
    rows = [
        reading(time=at(-7), temp=0.0),
        reading(time=at(-3)),
        reading(time=at(0), temp=14.0),
        reading(time=at(7) + SECOND, temp=1.0),
    ]
    assert ask(queries.hourly_temperature_series, current_weather=rows) == [
        ("Alder", at(hour - 7), approx(2.0 * hour), hour in (0, 7)) for hour in range(8)
    ]


def test_heat_spell_requires_three_consecutive_days_from_35_to_55_degrees(ask):
    temps = {"spell": [35.0, 55.0, 55.0], "mild": [36.0, 34.999, 36.0, 36.0]}
    temps |= {"spike": [36.0, 55.001, 36.0], "gap": [36.0, 36.0, None, 36.0]}
    rows = [
        reading(name, at(24 * n - 96), temp=t)
        for name in temps
        for n, t in enumerate(temps[name])
    ]
    actual = ask(queries.heat_spells, current_weather=rows)
    assert actual == [("spell", day(-4), day(-2), 3, 55.0, day(-3))]


def test_rollup_groups_null_country_and_breaks_ties_by_city_name(ask):
    rows = [
        reading("b", country="XA", temp=30.0),
        reading("a", country="XA", temp=99.0),
        reading("a", fetched=at(1), country="XA", temp=30.0),
        reading("a", at(-24), country="XA", temp=15.0),
        reading("c"),
    ]
    assert ask(queries.country_rollup, current_weather=rows * 2) == [
        ("all", None, None, 4, 3, 25.0, 30.0, "a"),
        ("country", None, None, 1, 1, None, None, None),
        ("country", "XA", None, 3, 2, 25.0, 30.0, "a"),
        ("country_day", None, day(0), 1, 1, None, None, None),
        ("country_day", "XA", day(-1), 1, 1, 15.0, 15.0, "a"),
        ("country_day", "XA", day(0), 2, 2, 30.0, 30.0, "a"),
    ]


def test_outlook_starts_at_current_hour_and_uses_only_latest_fetch(ask):
    rows = [
        reading(time=at(0) - SECOND, fetched=at(-1), temp_min=-9.0),
        reading(
            time=at(0), fetched=at(-1), temp_min=5.0, rain_3h=1.5, weather_main="Rain"
        ),
        reading(
            time=at(3), fetched=at(-1), temp_max=9.0, pop=0.5, weather_main="Clear"
        ),
        reading(time=at(24), fetched=at(-2)),
        reading("run out", at(-3), at(-5)),
        reading("run out", at(3), at(-6)),
    ]
    assert ask(queries.five_day_outlook, forecast_weather=rows * 2) == [
        ("Alder", day(0), at(-1), 2, 5.0, 9.0, None, 0.5, 1.5, 0.0, "Clear")
    ]


def test_revisions_span_midnight_and_skip_null_categories(ask):
    fetches = {
        -14: (10.0, "Rain"),
        -13: (11.0, "Snow"),
        -11: (7.0, "snow"),
        -10: (None, "Fog"),
    }
    fetches |= {-9: (8.0, None), -8: (9.0, "Rain")}
    rows = [
        reading(fetched=at(h), temp=t, weather_main=category)
        for h, (t, category) in fetches.items()
    ]
    actual = ask(
        queries.forecast_revisions,
        forecast_weather=[*rows, reading("once", temp=1.0)] * 2,
    )
    assert actual == [("Alder", at(0), 5, 10.0, 9.0, 4.0, 2)]


@mark.parametrize("towns", [0, 30_000], ids=["hot", "ordinary"])
def test_revisions_handle_duplicates_and_nulls_regardless_of_key_skew(ask, towns):
    fetches = {
        -13: (-0.0, "Rain"),
        -12: (3.0, "Snow"),
        -11: (2.0, None),
        -10: (None, "Fog"),
    }
    rows = [
        reading(name, fetched=at(hours), temp=temp, weather_main=category)
        for hours, (temp, category) in fetches.items()
        for name in (None, "partly timed")
    ]
    null_timestamp_cases = [("partly timed", 50.0), ("untimed", 1.0), ("untimed", 6.0)]
    rows += [
        reading(n, temp=t, weather_main="Fog") | {"ingested_at": None}
        for n, t in null_timestamp_cases
    ]
    rows += [
        reading("busy", fetched=at(-hours), temp=float(hours)) for hours in range(100)
    ]
    filler_rows = [reading(f"town {i}", temp=1.0) for i in range(towns)]
    actual = ask(
        queries.forecast_revisions, forecast_weather=[*rows, *filler_rows, *rows]
    )
    assert actual == [
        (None, at(0), 3, 0.0, 2.0, 3.0, 1),
        ("busy", at(0), 100, 99.0, 0.0, 1.0, 0),
        ("partly timed", at(0), 4, 0.0, 2.0, 3.0, 1),
        ("untimed", at(0), 2, None, None, 5.0, 0),
    ]
    assert math.copysign(1, actual[0][3]) == 1


def test_accuracy_matches_observations_within_30_minutes_and_prefers_earlier_on_tie(
    ask,
):
    observations = [
        reading("tie", at(-0.5), temp=0.0),
        reading("tie", at(-0.5), at(1), temp=10.0),
        reading("tie", at(0), temp=55.5),
        reading("tie", at(0.5), temp=20.0),
        reading("after", at(0.5), temp=-20.0),
        reading("far", at(0.5) + SECOND, temp=10.0),
        reading("far", at(-0.5) - SECOND, temp=10.0),
    ]
    forecasts = [
        reading("tie", fetched=at(-24) + SECOND, temp=13.0),
        reading("tie", fetched=at(0) - SECOND, temp=6.0),
        reading("tie", fetched=at(0), temp=50.0),
        reading("tie", fetched=at(-24), temp=55.0),
        reading("after", fetched=at(-1), temp=-19.0, country="XA"),
        reading("far", fetched=at(-1), temp=10.0),
    ]
    tables = {"current_weather": observations, "forecast_weather": forecasts * 2}
    assert ask(queries.forecast_accuracy_by_lead, **tables) == [
        (None, 0, 2, -0.5, 3.5, math.sqrt(12.5)),
        (None, 1, 1, 45.0, 45.0, 45.0),
        ("XA", 0, 1, 1.0, 1.0, 1.0),
    ]


def test_probabilities_are_binned_by_exact_tenths_with_one_in_last_bin(ask):
    observations = [
        reading("wet", weather_main="Drizzle"),
        reading("dry", weather_main="rain"),
    ]
    pops = [
        ("wet", 0.3),
        ("dry", 0.3),
        ("wet", 0.299),
        ("dry", 1.0),
        ("wet", 1.01),
        ("dry", 0.0),
    ]
    forecasts = [
        reading(name, fetched=at(-n), pop=pop) for n, (name, pop) in enumerate(pops, 1)
    ]
    tables = {"current_weather": observations, "forecast_weather": forecasts * 2}
    assert ask(queries.rain_probability_reliability, **tables) == [
        (0, 1, 0, 0.0, 0.0, 0.0),
        (2, 1, 1, 0.299, 1.0, approx(0.491401)),
        (3, 2, 1, 0.3, 0.5, approx(0.29)),
        (9, 1, 0, 1.0, 0.0, 1.0),
    ]


def test_imputation_propagates_from_both_ends_of_neighbor_chain(ask):
    known_temps = {0: 10.0, 6: 20.0}
    rows = [
        reading(str(n), lat=0.4 * n, lon=0.0, temp=known_temps.get(n))
        for n in [*range(7), 9]
    ]
    columns = ("city_name", "estimated_temp", "fill_round")
    assert ask(queries.missing_temperature_fill, *columns, current_weather=rows) == [
        ("1", 10.0, 1),
        ("2", 10.0, 2),
        ("3", 15.0, 3),
        ("4", 20.0, 2),
        ("5", 20.0, 1),
        ("9", None, None),
    ]
