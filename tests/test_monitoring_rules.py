"""Edge cases for data quality checks and audits, with manually computed expected results."""

from functools import partial

from skyledger.monitoring import queries
from tests.samples import (
    NOON,
    SECOND,
    at,
    city,
    day,
    make_lake_file,
    make_lake_path,
    reading,
)

COMPLETE_READING = {"temp": 1.0, "humidity": 50, "weather_main": "Rain", "pop": 0.5}


def listed(path, backend="local"):
    return {"file_path": path, "backend": backend, "size_bytes": 1}


def test_null_check_reports_each_null_and_allows_empty_strings(ask):
    observations = [reading("full", **COMPLETE_READING), reading("", weather_main="")]
    forecasts = [
        reading("ahead", at(3)),
        reading("beyond", at(24)),
        reading("full", **COMPLETE_READING),
    ]
    assert ask(
        queries.null_failures, current_weather=observations, forecast_weather=forecasts
    ) == [
        ("city_comparison", "temp_c", "", NOON),
        ("city_weather_daily", "avg_humidity_pct", "", at(-12)),
        ("city_weather_daily", "avg_temp_c", "", at(-12)),
        ("forecast_next24h", "precip_probability_pct", "ahead", at(3)),
        ("stg_current_weather", "humidity_pct", "", NOON),
        ("stg_current_weather", "temp_c", "", NOON),
        ("stg_forecast_weather", "precip_probability", "ahead", at(3)),
        ("stg_forecast_weather", "precip_probability", "beyond", at(24)),
    ]


def test_grain_check_flags_reloads_and_location_changes_but_not_name_variants_or_refetches(
    ask,
):
    observations = [
        *[reading("a")] * 3,
        reading("A"),
        reading("b", lat=1.0),
        reading("b", at(-1)),
    ]
    forecasts = [
        reading(fetched=at(-1)),
        reading(fetched=at(-1)),
        reading(fetched=at(-2)),
    ]
    assert ask(
        queries.grain_failures, current_weather=observations, forecast_weather=forecasts
    ) == [
        ("city_weather_daily", "b", at(-12), None, 2),
        ("stg_current_weather", "a", NOON, None, 3),
        ("stg_forecast_weather", "Alder", NOON, at(-1), 2),
    ]


def test_category_check_requires_exact_match_for_dominant_category_only(ask):
    categories = {
        "tie won": ["Clear", "clear"],
        "tie lost": ["Rain", ""],
        "none": [None],
    }
    categories |= {"spaced": ["Rain ", "Rain ", "Fog", None, None, None]}
    rows = [
        reading(c, at(-n), weather_main=value)
        for c in categories
        for n, value in enumerate(categories[c])
    ]
    columns = ("city_name", "dominant_weather", "snapshot_count")
    result = ask(queries.category_failures, *columns, current_weather=rows)
    assert result == [("spaced", "Rain ", 6), ("tie lost", "", 2)]


def test_missing_cities_matches_aliases_only_in_raw_tables_and_ignores_bucket(ask):
    tables = {
        "city_registry": [city("New Birch", alias="Old Birch")],
        "lake_listing": [
            listed(make_lake_path("current", "New Birch")),
            listed(make_lake_path("current", "Old Birch", at(-24))),
            listed(make_lake_path("forecast", "New Birch"), "bucket"),
        ],
        "current_weather": [
            reading("OLD BIRCH", at(-12)),
            reading("new birch", at(-12) - SECOND),
        ],
        "forecast_weather": [reading("New Birch ", at(-24)), reading("New Birch")],
    }
    assert ask(partial(queries.missing_cities, days=2), **tables) == [
        (day(-1), "lake_current", "New Birch", 1),
        (day(-1), "lake_forecast", "New Birch", 2),
        (day(-1), "raw_forecast", "New Birch", 1),
        (day(0), "lake_forecast", "New Birch", 2),
    ]


def test_reconciles_files_with_fetches_by_city_name_and_fetch_date(ask):
    paths = [make_lake_path(name=name) for name in ("match", "twice", "unloaded")]
    paths += [
        make_lake_path(name="match", root="owm"),
        make_lake_path("forecast", "lost"),
    ]
    rows = [reading("Alias", at(-48), NOON, pipeline_city_query="Match")]
    rows += [reading("twice"), reading("lost")] * 2
    tables = {"lake_listing": map(listed, paths), "current_weather": rows}
    assert ask(queries.lake_raw_reconciliation, **tables) == [
        (day(0), "lost", 0, 1, 2, "files_missing"),
        (day(0), "match", 1, 1, 1, "match"),
        (day(0), "twice", 1, 1, 2, "reloaded"),
        (day(0), "unloaded", 1, 0, 0, "not_loaded"),
    ]


def test_file_copies_conflict_only_when_content_differs(ask):
    content_by_root = {"owm": "x", "raw/raw/owm": "y", "raw/owm": "y", "backup": "z"}
    files = [
        make_lake_file(root=root, content=content)
        for root, content in content_by_root.items()
    ]
    files += [make_lake_file("forecast", root=root) for root in content_by_root]
    result = ask(queries.lake_copy_conflicts, lake_files=files)
    assert result == [
        ("current", "alder_20250703T120000Z.json", make_lake_path(), 3, 2)
    ]


def test_invalid_lake_path_reports_first_failed_check(ask):
    problems = {
        f"backup/{make_lake_path()}.tmp": "unknown_root",
        f"{make_lake_path('alerts')}.tmp": "unknown_endpoint",
        f"{make_lake_path()}.tmp".replace("month=07", "month=7"): "not_json",
        make_lake_path().replace("month=07/day=03", "month=06/day=31"): "no_date",
    }
    paths = [*problems, make_lake_path(root="owm"), make_lake_path().replace("/", "\\")]
    result = ask(
        queries.lake_stray_files,
        "file_path",
        "problem",
        lake_listing=map(listed, paths),
    )
    assert dict(result) == problems


def test_mirror_check_counts_legacy_roots_on_disk_but_not_in_bucket(ask):
    local_paths = [
        make_lake_path(name="both", root="owm"),
        make_lake_path(name="a"),
        make_lake_path(name="b"),
    ]
    bucket_paths = [
        make_lake_path(name="both"),
        make_lake_path(name="a", root="owm"),
        make_lake_path(name="c"),
    ]
    listing = [
        *map(listed, local_paths),
        *[listed(path, "bucket") for path in bucket_paths],
    ]
    assert ask(queries.bucket_mirror_gaps, lake_listing=listing) == [
        ("current", day(0), 1, 2, 1)
    ]


def test_daily_counts_and_city_lists_split_at_midnight_and_are_case_sensitive(ask):
    rows = [
        *[reading(name, at(-12)) for name in "baaB"],
        reading("c", at(-12) - SECOND),
    ]
    assert ask(
        queries.daily_counts, current_weather=rows, forecast_weather=rows[:1]
    ) == [
        ("mart", day(-1), 1, 1),
        ("mart", day(0), 3, 3),
        ("raw_current", day(-1), 1, 1),
        ("raw_current", day(0), 4, 3),
        ("raw_forecast", day(0), 1, 1),
        ("staging", day(-1), 1, 1),
        ("staging", day(0), 4, 3),
    ]
    pages = ask(partial(queries.daily_city_list, page_size=2), current_weather=rows)
    assert pages == [(day(-1), 1, 1, "c"), (day(0), 1, 2, "B, a"), (day(0), 2, 1, "b")]


def test_exactly_half_or_double_the_baseline_is_not_drift(ask):
    def make_daily_rows(*counts):
        return [
            reading(time=at(24 * n))
            for n, count in enumerate(counts)
            for _ in range(count)
        ]

    tables = {
        "current_weather": make_daily_rows(4, 2, 6, 9, 2),
        "forecast_weather": make_daily_rows(7, *[0] * 7, 1),
    }
    columns = ("source_table", "ingest_date", "distinct_rows", "baseline", "drift")
    result = [row[2:] for row in ask(queries.row_count_drift, *columns, **tables)]
    assert result[:3] == [(1, None, "none"), (1, 4.0, "none"), (1, 3.0, "none")]
    assert result[3:5] == [(1, 4.0, "high"), (1, 5.25, "low")]
    assert result[-2:] == [(0, 1.0, "low"), (1, 0.0, "high")]


def test_fetch_is_late_at_ninety_minutes_and_ties_are_not_out_of_order(ask):
    rows = [
        reading(time=at(-3), fetched=at(-1.5) - SECOND / 2),
        reading(time=at(-3), fetched=at(-1.5)),
        reading(time=at(-2), fetched=at(-1.5)),
        reading(time=at(-12) - SECOND, fetched=NOON),
    ]
    result = ask(queries.late_arrival_report, current_weather=rows * 2)
    assert result == [(day(0), 4, 2, 1, 1, 5399, 43_201)]


def test_observation_gap_must_exceed_seven_hours(ask):
    rows = [reading("steady", at(hours)) for hours in (-13.5, -6.5)]
    rows += [
        reading("quiet", time)
        for time in (at(-61), at(-13.5) - 2 * SECOND, at(-6.5) - SECOND)
    ]
    assert ask(queries.observation_gaps, current_weather=rows) == [
        ("quiet", at(-61), at(-13.5) - 2 * SECOND, 170_998, 1, False),
        ("quiet", at(-13.5) - 2 * SECOND, at(-6.5) - SECOND, 25_201, 0, False),
        ("quiet", at(-6.5) - SECOND, at(0.5), 25_201, 0, True),
    ]


def test_stuck_sensor_requires_four_observations_spanning_a_full_day(ask):
    times = {"stuck": [at(-24), at(-2), at(-1), NOON], "few": [at(-48), at(-24), NOON]}
    times |= {
        "brief": [at(-24) + SECOND, at(-2), at(-1), NOON],
        "revised": times["stuck"],
    }
    rows = [reading(name, time, temp=7.0) for name in times for time in times[name]]
    rows += [reading("stuck", at(-3)), reading("revised", at(-1), at(1), temp=7.001)]
    result = ask(queries.stuck_sensors, current_weather=rows * 2)
    assert result == [("stuck", at(-24), NOON, 7.0, 4)]


def test_reverted_location_creates_new_version_even_within_one_observation(ask):
    fetches = [
        (-9, 0, 1.0),
        (-8, 0, 1.00004),
        (-8, 1, 1.00005),
        (-8, 2, 1.0),
        (-8, 3, 1.0),
    ]
    city_fields = {"city_id": 1, "country": "XA", "lon": 2.0}
    rows = [
        reading(time=at(h), fetched=at(f), lat=lat, **city_fields)
        for h, f, lat in fetches
    ]
    columns = (
        "version_number",
        "latitude",
        "valid_from",
        "valid_to",
        "is_current",
        "fetch_count",
    )
    tables = {"current_weather": [*rows, reading(**city_fields)] * 2}
    assert ask(queries.city_location_history, *columns, **tables) == [
        (1, 1.0, at(-9), at(-8), False, 2),
        (2, 1.0001, at(-8), at(-8), False, 1),
        (3, 1.0, at(-8), None, True, 2),
    ]


def test_usual_name_is_most_frequent_with_ties_broken_by_sort_order(ask):
    names = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (2, "y"),
        (2, "Y"),
        (3, "z"),
        (None, "m"),
        (None, "n"),
    ]
    rows = [reading(name, city_id=city_id) for city_id, name in names]
    columns = ("city_name", "row_count", "usual_name")
    result = ask(queries.city_name_variants, *columns, current_weather=rows)
    assert result == [("Y", 1, "Y"), ("a", 1, "b"), ("b", 2, "b"), ("y", 1, "Y")]


def test_revision_is_reported_even_if_reverted(ask):
    temps = {"back": [5.0, 7.5, 5.0, None], "same": [5.0, 5.0, None]}
    rows = [
        reading(c, fetched=at(n), temp=t) for c in temps for n, t in enumerate(temps[c])
    ]
    result = ask(queries.revised_observations, current_weather=rows)
    assert result == [("back", NOON, 5.0, 5.0, 2.5, at(2))]


def test_forecast_audit_requires_forty_evenly_spaced_valid_intervals(ask):
    def make_forecast_rows(name, count):
        return [
            reading(
                name,
                at(3 * n),
                NOON,
                dt_txt=f"{at(3 * n):%F %T}",
                temp=60.0,
                humidity=0,
            )
            for n in range(count)
        ]

    invalid_fetch = make_forecast_rows("odd", 42)
    del invalid_fetch[20]
    invalid_values = [
        {"temp": 60.5, "humidity": 101},
        {"humidity": None},
        {"dt_txt": None},
    ]
    for row, overrides in zip(
        invalid_fetch,
        [*invalid_values, {"dt_txt": "2025-07-03 21:00:00 "}, {"temp": -90.0}],
    ):
        row |= overrides
    rows = [
        *invalid_fetch,
        *make_forecast_rows("short", 39),
        *make_forecast_rows("whole", 40),
    ] * 2
    assert ask(queries.forecast_fetch_audit, forecast_weather=rows) == [
        ("odd", NOON, 41, NOON, at(123), 1, 2, 2, False),
        ("short", NOON, 39, NOON, at(114), 0, 0, 0, False),
        ("whole", NOON, 40, NOON, at(117), 0, 0, 0, True),
    ]
