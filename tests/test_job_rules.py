"""Edge-case tests for pipeline runs, models and merges, with hand-calculated expected results."""

import json

from skyledger.ingest import queries as ingest
from skyledger.models import queries as models
from skyledger.plans import queries as plans
from skyledger.streaming import queries as streaming
from tests.samples import (
    NOON,
    SECOND,
    at,
    city,
    current_body,
    day,
    forecast_body,
    make_full_run_responses,
    make_lake_file,
    make_lake_path,
    reading,
    response,
)

REGISTRY = [city("b"), city("Z", alias="a")]

# Three runs: a passing run with a retry, one missing a forecast, and one with the wrong lookup key.
RUNS = [
    *make_full_run_responses("ab", at(-12)),
    response("b", run=at(-12), after=2, http_status=500),
    *make_full_run_responses("ab", at(-6))[:-1],
    response("b", "forecast", at(-6), after=2, http_status=429),
    response("b", "forecast", at(-6), after=2, http_status=None),
    response("b", "forecast", at(-6), after=1, http_status=401),
    response("Z"),
]


def test_completeness_gate_accepts_any_successful_attempt_and_reports_current_first(
    ask,
):
    assert ask(
        ingest.completeness_gate, api_responses=RUNS, city_registry=REGISTRY
    ) == [
        (at(-12), "current", 2, 0, "-", False, True, False),
        (at(-12), "forecast", 2, 0, "-", False, True, False),
        (at(-6), "current", 2, 0, "-", False, False, False),
        (at(-6), "forecast", 1, 1, "b", True, False, True),
        (NOON, "current", 0, 2, "Z, b", True, False, True),
        (NOON, "forecast", 0, 2, "Z, b", True, False, False),
    ]


def test_failed_run_report_lists_missing_cities_with_last_attempt(ask):
    not_requested = (0, "not_requested", None, None)
    assert ask(plans.failed_run_report, api_responses=RUNS, city_registry=REGISTRY) == [
        (at(-6), "forecast", "b", 3, "no_response", None, at(-6) + 2 * SECOND),
        *[
            (NOON, endpoint, name, *not_requested)
            for endpoint in ("current", "forecast")
            for name in "Zb"
        ],
    ]


def test_scheduled_run_fails_if_any_city_fails_and_manual_run_only_if_all_fail(ask):
    manual_responses = [
        *make_full_run_responses("ab", at(1), "manual")[:-1],
        response("a", run=at(2), kind="manual"),
    ]
    assert ask(
        ingest.failure_policy,
        api_responses=RUNS + manual_responses,
        city_registry=REGISTRY,
    ) == [
        ("manual", at(1), 2, 1, False),
        ("manual", at(2), 1, 1, True),
        ("scheduled", at(-12), 2, 0, False),
        ("scheduled", at(-6), 2, 1, True),
        ("scheduled", NOON, 2, 2, True),
    ]


def test_request_usage_counts_retries_only_within_same_run(ask):
    assert ask(ingest.request_usage, api_responses=RUNS) == [
        (day(0), "scheduled", "current", 6, 1, 0, 0),
        (day(0), "scheduled", "forecast", 6, 2, 1, 1),
    ]


def test_file_discovery_deduplicates_by_endpoint_and_filename_using_root_priority(ask):
    files = [
        make_lake_file(root=root) for root in ("owm", "raw/owm", "raw/raw/owm", "other")
    ]
    files += [make_lake_file("forecast", root=root) for root in ("owm", "raw/raw/owm")]
    files += [
        make_lake_file() | {"file_path": path}
        for path in ("owm/current/x.json", "owm/current/x")
    ]
    columns = ("file_path", "write_date", "copies")
    assert ask(ingest.lake_file_discovery, *columns, lake_files=files) == [
        ("owm/current/x.json", None, 1),
        (make_lake_path(), day(0), 3),
        (make_lake_path("forecast", root="raw/raw/owm"), day(0), 2),
    ]


def test_ingest_dry_run_returns_full_documents_and_rejection_reasons(ask):
    body = forecast_body("b") | {"unknown": ["é" * 5000, None]}
    rows = [response("b", "forecast", after=0, body=body), response("b", after=0)]
    rows += [
        response("a", after=0, body=current_body() | {"wind": None}),
        response("a", body=""),
    ]
    columns = (
        "storage_key",
        "position",
        "reject_reason",
        "dt_utc",
        "visibility",
        "pop",
        "document",
    )
    actual = ask(
        plans.ingest_rehearsal, *columns, api_responses=rows, city_registry=REGISTRY
    )
    assert [row[:-1] for row in actual] == [
        (make_lake_path("current", "b"), 1, None, NOON, 9000, None),
        (make_lake_path("current", "Z"), 1, "bad_shape", None, None, None),
        *[
            (make_lake_path("forecast", "b"), n, None, at(3 * n), None, 0.4)
            for n in (1, 2, 3)
        ],
    ]
    metadata = {
        "ingested_at": "2025-07-03T12:00:00.000000+00:00",
        "pipeline_city_query": "b",
    }
    assert [row[-1] and json.loads(row[-1]) for row in actual[2:]] == [
        body | metadata,
        None,
        None,
    ]


def test_mart_ordering_assigns_equal_rank_to_ties_with_gaps(ask):
    observations = [
        reading("a", temp=5.0),
        reading("B", temp=5.0),
        reading("B", at(-1), lat=1.0),
    ]
    forecasts = [reading("a", at(3)), reading("a"), reading("a"), reading("B", at(6))]
    tables = {
        "current_weather": [*observations, reading("A", at(-24))],
        "forecast_weather": forecasts,
    }
    assert ask(models.mart_ordering, **tables) == [
        ("city_comparison", 1, "B", NOON),
        ("city_comparison", 1, "a", NOON),
        ("city_comparison", 3, "A", at(-24)),
        *[("city_weather_daily", 1, "B", at(-12))] * 2,
        ("city_weather_daily", 3, "a", at(-12)),
        ("city_weather_daily", 4, "A", at(-36)),
        ("forecast_next24h", 1, "B", at(6)),
        *[("forecast_next24h", 2, "a", NOON)] * 2,
        ("forecast_next24h", 4, "a", at(3)),
    ]


def test_only_distinct_daily_mart_deduplicates_reloads_and_refetches(ask):
    rows = [*[reading(temp=10.0)] * 3, reading(fetched=at(1), temp=20.0)]
    tables = {"current_weather": [*rows, reading(time=at(-1), temp=1.01)]}
    columns = ("avg_temp_c", "snapshot_count")
    assert ask(models.city_weather_daily, *columns, **tables) == [(10.2, 5)]
    assert ask(models.distinct_city_weather_daily, *columns, **tables) == [(10.51, 2)]


def test_next24h_peak_temperature_uses_latest_forecast_per_interval(ask):
    fetches = [(0, -2, 30.0), (0, -1, 10.0), (3, -2, 20.0), (24, -1, 40.0)]
    rows = [
        reading(time=at(forecast_offset), fetched=at(fetch_offset), temp=temp)
        for forecast_offset, fetch_offset, temp in fetches
    ]
    columns = ("forecast_at_utc", "forecast_temp_c", "is_peak_temp_hour")
    actual = ask(models.newest_forecast_next24h, *columns, forecast_weather=rows)
    assert actual == [(NOON, 10.0, False), (at(3), 20.0, True)]


def test_catalog_reports_exact_counts_and_includes_empty_models(ask):
    rows = [reading("", temp=0.0, city_id=2**60), reading("a", at(-24), temp=-0.0)]
    rows += [reading("a", city_id=2**60 + 1)] * 2
    catalog = {
        row[:2]: row[2:] for row in ask(plans.model_catalog, current_weather=rows)
    }
    assert len(catalog) == 28 + 27 + 30 + 24 + 25 + 15
    staging_stats = {
        name: row
        for (model, name), row in catalog.items()
        if model == "stg_current_weather"
    }
    assert staging_stats["city_name"] == ("string", 4, 0, 2, None, None, None, None)
    assert staging_stats["temp_c"] == ("double", 4, 2, 1, 0.0, 0.0, None, None)
    assert staging_stats["city_id"] == ("bigint", 4, 1, 2, 2.0**60, 2.0**60, None, None)
    assert staging_stats["observed_date"] == (
        "date",
        4,
        0,
        2,
        None,
        None,
        at(-36),
        at(-12),
    )
    assert catalog["mart_forecast_next24h", "is_peak_temp_hour"] == (
        "boolean",
        0,
        0,
        0,
        *[None] * 4,
    )


def test_row_ingested_at_cutoff_refreshes_its_observation_date(ask):
    rows = [
        reading("old", at(-48), at(-12) - SECOND),
        reading("a", at(-24), temp=1.0),
        reading("bystander", at(-24)),
        reading("a", at(-23), at(-12), temp=2.0),
        reading("new", at(-24), at(-12)),
    ]
    columns = (
        "city_name",
        "weather_date",
        "avg_temp_c",
        "snapshot_count",
        "previous_snapshot_count",
    )
    assert ask(plans.daily_mart_refresh, *columns, current_weather=rows) == [
        ("a", day(-1), 1.5, 2, 1),
        ("bystander", day(-1), None, 1, 1),
        ("new", day(-1), None, 1, 0),
    ]


def test_forecast_upsert_replaces_entire_row_including_nulls(ask):
    rows = [
        reading(name, fetched=at(-12) - SECOND, temp=1.0) for name in ("old", "both")
    ]
    rows += [reading(name, fetched=at(-12), pop=0.5) for name in ("new", "both")]
    assert ask(plans.latest_forecast_upsert, forecast_weather=rows * 2) == [
        ("both", NOON, at(-12), None, 0.5, None, 2, "updated"),
        ("new", NOON, at(-12), None, 0.5, None, 1, "inserted"),
        ("old", NOON, at(-12) - SECOND, 1.0, None, None, 1, "kept"),
    ]


def test_freshness_is_keyed_by_registry_name_and_warns_at_90_minutes(ask):
    rows = [
        reading("alias", at(-5), at(-1) + SECOND, pipeline_city_query="fresh"),
        reading("fresh", at(-3)),
        reading("quiet", at(-2), at(-1)),
        reading("silent", pipeline_city_query="Silent"),
    ]
    tables = {
        "current_weather": rows,
        "city_registry": map(city, ["fresh", "quiet", "silent"]),
    }
    assert ask(streaming.stream_city_freshness, **tables) == [
        ("fresh", at(-1) + SECOND, at(-3), 89, "OK"),
        ("quiet", at(-1), at(-2), 90, "WARN"),
        ("silent", None, None, None, "FAIL"),
    ]
