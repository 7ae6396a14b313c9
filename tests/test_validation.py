"""Tests for API response validation. The invalid response bodies are synthetic."""

import pytest

from skyledger.ingest.validation import with_validation_results
from tests.samples import (
    ABSENT,
    serialize_body,
    current_body,
    copy_with_overrides,
    forecast_body,
    make_dataframe,
    response,
)

VALID_JSON = serialize_body(current_body())


def current(overrides):
    return response(body=copy_with_overrides(current_body(), overrides))


def forecast(overrides):
    return response(
        endpoint="forecast", body=copy_with_overrides(forecast_body(), overrides)
    )


# Maps each case name to a response and its expected verdict, absent_keys and interval_count.
CASES = {
    "good": (current({}), "ok", None, None),
    "no answer": (response(http_status=None), "no_response", None, None),
    "client error": (response(http_status=400), "http_error", None, None),
    "redirect": (response(http_status=399), "ok", None, None),
    "other endpoint": (response(endpoint="history"), "unknown_endpoint", None, None),
    "no body": (response(body=None), "bad_json", None, None),
    "empty body": (response(body=""), "bad_json", None, None),
    "cut off": (response(body=VALID_JSON[:-1]), "bad_json", None, None),
    "trailing text": (response(body=f"{VALID_JSON} thanks"), "bad_json", None, None),
    "two documents": (
        response(body=f"{VALID_JSON},{VALID_JSON}"),
        "bad_json",
        None,
        None,
    ),
    "in a list": (response(body=f"[{VALID_JSON}]"), "bad_json", None, None),
    "null document": (response(body="null"), "bad_json", None, None),
    "single quotes": (
        response(body=VALID_JSON.replace('"', "'")),
        "bad_json",
        None,
        None,
    ),
    "padded": (response(body=f"\n {VALID_JSON}\r\n"), "ok", None, None),
    "repeated key": (
        response(body='{"weather": [],' + VALID_JSON[1:]),
        "ok",
        None,
        None,
    ),
    "absent keys": (
        current({"wind": ABSENT, "dt": ABSENT}),
        "missing_keys",
        "dt, wind",
        None,
    ),
    "null key": (current({"wind": None}), "ok", None, None),
    "no conditions": (current({"weather": []}), "bad_weather", None, None),
    "conditions as text": (current({"weather": "[1]"}), "bad_weather", None, None),
    "null condition": (current({"weather": [None]}), "ok", None, None),
    "coldest": (current({"main.temp": -90, "main.humidity": 0}), "ok", None, None),
    "hottest": (current({"main.temp": 60.0, "main.humidity": 100}), "ok", None, None),
    "too cold": (current({"main.temp": -90.01}), "bad_temperature", None, None),
    "too hot": (
        current({"main.temp": 999, "main.humidity": 150}),
        "bad_temperature",
        None,
        None,
    ),
    "quoted number": (current({"main.temp": "21"}), "bad_temperature", None, None),
    "null readings": (current({"main": None}), "bad_temperature", None, None),
    "too humid": (current({"main.humidity": 100.5}), "bad_humidity", None, None),
    "boolean": (current({"main.humidity": True}), "bad_humidity", None, None),
    "good forecast": (forecast({}), "ok", None, 3),
    "bare": (
        response(endpoint="forecast", body="{}"),
        "missing_keys",
        "city, list",
        None,
    ),
    "capital key": (
        forecast({"list": ABSENT, "List": [1]}),
        "missing_keys",
        "list",
        None,
    ),
    "null city": (forecast({"city": None}), "ok", None, 3),
    "no intervals": (forecast({"list": []}), "empty_list", None, None),
    "null list": (forecast({"list": None}), "empty_list", None, None),
    "first without text": (
        forecast({"list.0.dt_txt": ABSENT}),
        "bad_interval",
        None,
        3,
    ),
    "first is a number": (forecast({"list.0": 5}), "bad_interval", None, 3),
    "first with nulls": (
        forecast({"list.0.main": None, "list.0.dt_txt": None}),
        "ok",
        None,
        3,
    ),
    "later ones are free": (
        forecast({"list.1": "x", "list.2.main": ABSENT}),
        "ok",
        None,
        3,
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    responses_df = make_dataframe(
        spark, "api_responses", [case[0] for case in CASES.values()]
    )
    return {
        row.response_id: row for row in with_validation_results(responses_df).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_validation_returns_expected_results(verdicts, case):
    api_response, *expected = CASES[case]
    row = verdicts[api_response["response_id"]]
    assert [row.verdict, row.absent_keys, row.interval_count] == expected
