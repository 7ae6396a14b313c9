"""Tests for validating and flattening lake documents. The malformed documents are synthetic."""

import pytest

from skyledger.ingest import queries as ingest
from skyledger.ingest.documents import parse_documents, raw_rows, get_rejected_files
from skyledger.ingest.profile import profile_fields
from skyledger.ingest.validation import with_validation_results
from skyledger.plans import queries as plans
from skyledger.schemas import RAW_COLUMNS
from tests.samples import (
    ABSENT,
    NOON,
    serialize_body,
    at,
    document,
    copy_with_overrides,
    make_dataframe,
    make_lake_file,
    response,
    write_dataset,
)
from tests.support import (
    assert_matches_statement,
    get_physical_plan,
    collect_sorted_tuples,
)

VALID_JSON = serialize_body(document(), indent=2)


def nest_in_arrays(depth, value=""):
    return "[" * depth + value + "]" * depth


def append_json_member(text, value, key="extra"):
    return f'{text[:-1]}, "{key}": {value}}}'


def current(overrides):
    return "current", serialize_body(
        copy_with_overrides(document(), overrides), indent=2
    )


def forecast(overrides):
    return "forecast", serialize_body(
        copy_with_overrides(document("forecast"), overrides), indent=2
    )


CASES = {
    "good": (current({}), None),
    "empty": (("current", ""), "bad_json"),
    "cut off": (("current", VALID_JSON[:300]), "bad_json"),
    "doubled": (("current", VALID_JSON * 2), "bad_json"),
    "closes a list around it": (("current", VALID_JSON + ',null],"x":[1'), "bad_json"),
    "opens a list anew": (("current", '{}],"entries":[{},' + VALID_JSON), "bad_json"),
    "deep unread member": (
        ("current", append_json_member(VALID_JSON, nest_in_arrays(30_000))),
        None,
    ),
    "long unread number": (
        ("current", append_json_member(VALID_JSON, "9" * 5000)),
        None,
    ),
    "deep and in doubt": (
        ("current", append_json_member(VALID_JSON, nest_in_arrays(1100, "null"))),
        "too_deep",
    ),
    "time before 1900": (current({"dt": -3_000_000_000}), None),
    "time in milliseconds": (current({"dt": 1_751_544_000_000}), None),
    "list": (("forecast", "[]"), "bad_json"),
    "not a number": (("current", VALID_JSON.replace("21.5", "NaN")), "bad_json"),
    "absent objects": (
        current({"main": ABSENT, "weather": ABSENT, "sys": ABSENT}),
        None,
    ),
    "null readings": (current({"main.temp": None, "weather.0.main": None}), None),
    "null in a text": (current({"name": 'null\null "main": null'}), None),
    "null object": (current({"wind": None}), "bad_shape"),
    "text for object": (current({"coord": ""}), "bad_shape"),
    "list for object": (current({"clouds": [{"all": 1}]}), "bad_shape"),
    "no conditions": (current({"weather": []}), "bad_shape"),
    "null conditions": (current({"weather": None}), "bad_shape"),
    "condition as text": (current({"weather": ["{}"]}), "bad_shape"),
    "odd second condition": (
        current({"weather": [{"main": "Grêle"}, 5, {"id": "x"}]}),
        None,
    ),
    "texts like other values": (
        current({"name": "1e5", "sys.country": "[true]"}),
        None,
    ),
    "unread member": (current({"rain": None, "pop": "high"}), None),
    "shape goes first": (current({"name": ABSENT, "sys": 1, "id": "x"}), "bad_shape"),
    "no name": (current({"name": ABSENT}), "missing_required"),
    "null time": (current({"dt": None, "id": "x"}), "missing_required"),
    "no stamp": (current({"ingested_at": ABSENT}), "missing_required"),
    "empty name": (current({"name": ""}), None),
    "quoted time": (current({"dt": "1751544000"}), "bad_type"),
    "time beyond the calendar": (current({"dt": 10**15}), "bad_type"),
    "quoted number": (current({"main.temp": "21.5"}), "bad_type"),
    "quoted NaN": (current({"main.temp": "NaN"}), "bad_type"),
    "fraction for integer": (current({"main.humidity": 22.0}), "bad_type"),
    "integer beyond 64 bits": (current({"id": 2**63}), "bad_type"),
    "number for text": (current({"name": 5}), "bad_type"),
    "object for text": (current({"weather.0.icon": {}}), "bad_type"),
    "boolean for text": (current({"sys.country": False}), "bad_type"),
    "boolean": (current({"visibility": True}), "bad_type"),
    "no ISO time": (current({"ingested_at": "yesterday"}), "bad_type"),
    "good forecast": (forecast({}), None),
    "odd conditions": (
        forecast({"list.0.weather": [{"id": "x", "main": "Ö"}, [], 5]}),
        None,
    ),
    "no rows to fail": (
        forecast({"list": [], "city.id": "x", "ingested_at": ABSENT}),
        None,
    ),
    "bare": (("forecast", "{}"), None),
    "null city without rows": (forecast({"list": [], "city": None}), "bad_shape"),
    "null list": (forecast({"list": None}), "bad_shape"),
    "object for list": (forecast({"list": {}}), "bad_shape"),
    "null interval": (forecast({"list.2": None}), "bad_shape"),
    "number for interval": (forecast({"list.1": 3}), "bad_shape"),
    "null rain": (forecast({"list.2.rain": None, "list.0.dt": ABSENT}), "bad_shape"),
    "one without time": (
        forecast({"list.2.dt": ABSENT, "list.0.pop": ""}),
        "missing_required",
    ),
    "no city": (forecast({"city": ABSENT}), "missing_required"),
    "one bad amount": (forecast({"list.1.rain.3h": "1"}), "bad_type"),
    "number for time text": (forecast({"list.1.dt_txt": 2025}), "bad_type"),
}


@pytest.fixture(scope="module")
def parsed(spark):
    files = [(name, *file) for name, (file, _) in CASES.items()]
    df = spark.createDataFrame(
        files, "file_path string, endpoint string, content string"
    )
    df = parse_documents(df).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def reasons(parsed):
    return dict(collect_sorted_tuples(parsed, "file_path", "reason"))


@pytest.mark.parametrize("case", CASES)
def test_rejection_reason(reasons, case):
    assert reasons[case] == CASES[case][1]


def test_rejected_files_preserve_content_and_produce_no_rows(parsed):
    rejected = {
        name: text.encode() for name, ((_, text), reason) in CASES.items() if reason
    }
    assert (
        dict(collect_sorted_tuples(get_rejected_files(parsed), "file_path", "content"))
        == rejected
    )
    for endpoint in RAW_COLUMNS:
        loaded_paths = {
            path
            for (path,) in collect_sorted_tuples(
                raw_rows(parsed, endpoint), "file_path"
            )
        }
        assert loaded_paths.isdisjoint(rejected)


@pytest.mark.parametrize("endpoint", RAW_COLUMNS)
def test_rows_match_raw_schema(parsed, endpoint):
    dtypes = raw_rows(parsed, endpoint).drop("file_path", "place").dtypes
    assert dtypes == list(RAW_COLUMNS[endpoint].items())


def test_observation_values_are_preserved(parsed):
    observation_df = raw_rows(parsed, "current").filter("file_path = 'good'")
    columns = (
        "city_id",
        "lat",
        "dt_utc",
        "feels_like",
        "temp_max",
        "weather_id",
        "weather_desc",
    )
    expected = (5_000_000_001, 48.12345, NOON, 20.0, 24.125, 500, "pluie légère")
    assert collect_sorted_tuples(observation_df, *columns) == [expected]


def test_forecast_produces_one_row_per_interval(parsed):
    columns = ("place", "city_name", "dt_utc", "rain_3h", "snow_3h", "ingested_at")
    assert collect_sorted_tuples(
        raw_rows(parsed, "forecast").filter("file_path = 'good forecast'"), *columns
    ) == [
        (position, "Alder", at(3 * position + 3), 1.5, None, NOON)
        for position in range(3)
    ]


def test_malformed_entries_after_first_weather_condition_are_ignored(parsed):
    dfs = {
        endpoint: raw_rows(parsed, endpoint).filter("file_path LIKE 'odd%'")
        for endpoint in RAW_COLUMNS
    }
    columns = ("weather_main", "wind_speed", "ingested_at")
    assert collect_sorted_tuples(dfs["current"], *columns) == [("Grêle", 3.5, NOON)]
    assert collect_sorted_tuples(dfs["forecast"], *columns) == [
        (category, 3.5, NOON) for category in ("Rain", "Rain", "Ö")
    ]


def iter_member_paths(value, prefix=""):
    members = dict(enumerate(value)) if isinstance(value, list) else value
    for key, member in members.items():
        yield f"{prefix}{key}"
        if isinstance(member, dict | list):
            yield from iter_member_paths(member, f"{prefix}{key}.")


def test_validation_matches_sql_for_every_single_field_mutation(spark, tmp_path):
    values = [
        ABSENT,
        None,
        "",
        "7",
        "{}",
        7,
        1.5,
        True,
        [],
        [None],
        [7],
        [{}],
        [{}, 7],
        {},
    ]
    mutated_docs = [
        (endpoint, copy_with_overrides(document(endpoint), {path: value}))
        for endpoint in RAW_COLUMNS
        for path in iter_member_paths(document(endpoint))
        for value in values
    ]
    data_dir = write_dataset(
        tmp_path,
        lake_files=[
            make_lake_file(endpoint, str(n), content=doc)
            for n, (endpoint, doc) in enumerate(mutated_docs)
        ],
        api_responses=[
            response(endpoint=endpoint, body=doc) for endpoint, doc in mutated_docs
        ],
    )
    for query in (
        plans.load_quarantine,
        plans.load_current_weather,
        plans.load_forecast_weather,
        ingest.validate_current,
        ingest.validate_forecast,
    ):
        assert_matches_statement(query(spark, data_dir), query.__name__, data_dir)


def test_field_profile_counts_values_and_responses_at_any_depth(spark):
    bodies = [
        '{"a": [[1, 2.5], {"b": null}], "a[]": true, "": {"": "x"}}',
        '{"a": []}',
        "[1]",
        "{",
    ]
    responses_df = make_dataframe(
        spark, "api_responses", [response(body=body) for body in bodies]
    )
    columns = ("field_path", "json_type", "value_count", "response_count")
    assert collect_sorted_tuples(profile_fields(responses_df), *columns) == [
        ("", "object", 1, 1),
        (".", "string", 1, 1),
        ("a", "array", 2, 2),
        ("a[]", "array", 1, 1),
        ("a[]", "boolean", 1, 1),
        ("a[]", "object", 1, 1),
        ("a[].b", "null", 1, 1),
        ("a[][]", "number", 2, 1),
    ]


def test_field_profile_handles_arbitrary_numbers_and_strings_and_flags_excessive_nesting(
    spark,
):
    edge_case_body = {'é "1": 2': '\\": {"', "-5": "12", "n": -1.5e-300}
    bodies = [
        append_json_member(serialize_body(edge_case_body), "9" * 5000),
        f'{{"deep": {nest_in_arrays(30_000)}}}',
    ] * 2
    profile_df = profile_fields(
        make_dataframe(spark, "api_responses", [response(body=body) for body in bodies])
    )
    assert collect_sorted_tuples(
        profile_df, "field_path", "json_type", "response_count"
    ) == [
        ("", "too_deep", 2),
        ("-5", "string", 2),
        ("extra", "number", 2),
        ("n", "number", 2),
        ('é "1": 2', "string", 2),
    ]
    assert "Python" not in get_physical_plan(
        profile_df
    ) and "Arrow" not in get_physical_plan(profile_df)


def test_validation_requires_single_json_object_and_ignores_depth_of_unused_fields(
    spark,
):
    expected_verdicts = {
        VALID_JSON + ',null],"x":[1': "bad_json",
        append_json_member(VALID_JSON, nest_in_arrays(30_000)): "ok",
        append_json_member(VALID_JSON, nest_in_arrays(30_000), "wind"): "too_deep",
    }
    validated_df = with_validation_results(
        make_dataframe(
            spark, "api_responses", [response(body=body) for body in expected_verdicts]
        )
    )
    assert (
        dict(collect_sorted_tuples(validated_df, "body", "verdict"))
        == expected_verdicts
    )
