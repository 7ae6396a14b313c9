"""End-to-end CLI tests, from API response ingestion to warehouse health checks."""

import pytest

from skyledger.cli import COMMANDS, main
from skyledger.sources.dataset import table_path
from tests.messy import REGISTRY
from tests.samples import (
    serialize_body,
    at,
    forecast_body,
    make_full_run_responses,
    make_lake_file,
    write_lake_files,
    reading,
    response,
    write_dataset,
)
from tests.support import read_json_lines


@pytest.fixture
def command(spark, tmp_path, lake_root, capsys):
    """Provide a CLI runner that fills in option values and returns (exit code, stdout without spaces)."""
    responses = [
        *make_full_run_responses("AB"),
        response("A", run=at(-6)),
        *make_full_run_responses("A", at(-1), "manual"),
    ]
    archive = [reading("A", at(-72))]
    data_dir = write_dataset(
        tmp_path, api_responses=responses, backfill_weather=archive
    )
    (tmp_path / "cities.csv").write_text("name,country,owm_query\nA,XA,\nB,XA,\n")
    option_values = {
        "--warehouse": str(tmp_path / "warehouse"),
        "--as-of": "2025-07-03T12:30",
        "--lake": str(lake_root),
        "--registry": str(tmp_path / "cities.csv"),
        "--responses": table_path(data_dir, "api_responses"),
        "--archive": table_path(data_dir, "backfill_weather"),
    }

    def run(command_line):
        args = command_line.split()
        if "warehouse" in COMMANDS[args[0]][1]:
            args += ["--warehouse", "--as-of"]
        exit_code = main(
            [
                f"{arg}={option_values[arg]}" if arg in option_values else arg
                for arg in args
            ]
        )
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run


def test_health_checks_pass_after_complete_scheduled_run(command):
    run_command = "run --lake --registry --responses --run-time"
    assert command(f"{run_command} 2025-07-03T06:00")[0] == 1
    assert command("health --lake --registry --days 1 --stage raw")[0] == 1
    assert command(f"{run_command} 2025-07-03T12:00")[0] == 0
    assert command("health --lake --registry --date 2025-07-03")[0] == 0
    assert command("test")[0] == 0
    assert "|mart_city_comparison|city_name|string|2|0|2|" in command("catalog")[1]
    assert (
        "|before|2025-07-03|3|2|2|6|2|0|OK|NULL|" in command("catch-up --registry")[1]
    )
    output = command("status --lake --registry --json")[1]
    assert "|2025-07-03|OK|n/a|OK|OK|2|" in output
    missing_records = read_json_lines(output.split("file:")[1].splitlines()[0])
    assert len(missing_records) == 12 and all(
        row["status_date"] < "2025-07-03" for row in missing_records
    )


def test_pipeline_steps_can_run_manually(command, lake_root):
    extract_command = "extract --lake --registry --responses"
    assert command(f"{extract_command} --city Atlantis")[0] == 1
    assert (
        "raw/owm/forecast/city=a/"
        in command(f"{extract_command} --city a --dry-run")[1]
    )
    assert not lake_root.exists()
    assert command(extract_command)[0] == 0
    assert "|forecast|2|3|" in command("load --lake --dry-run")[1]
    assert "|forecast|1|0|3|1|" in command("load --lake --date 2025-07-03")[1]
    assert "|2025-06-30|1|1|" in command("backfill --archive")[1]
    assert "|mart_city_weather_daily|mart_weather|table|2|1|24|" in command("build")[1]


def test_reports_and_documents_are_not_truncated(command, tmp_path):
    for command_line in ("extract --lake --city a --dry-run", "rehearse"):
        assert serialize_body(forecast_body("A", at(-1)))[1:].replace(" ", "") in (
            command(f"{command_line} --registry --responses")[1]
        )
    names = [f"city{i}" for i in range(300)]
    (tmp_path / "cities.csv").write_text(
        "name,country,owm_query\n" + ",XA,\n".join([*names, ""])
    )
    for command_line in ("health", "status"):
        report_dir = (
            command(f"{command_line} --lake --registry --days 1")[1]
            .split("file:")[-1]
            .strip()
        )
        assert {record.get("city") for record in read_json_lines(report_dir)} >= set(
            names
        )


def test_runs_query_by_name(spark, messy_dir, tmp_path):
    args = [
        "query",
        "--dataset",
        messy_dir,
        "--output",
        str(tmp_path / "keys"),
        "--name",
    ]
    assert main([*args, "ingest.city_lookup_keys"]) == 0
    assert spark.read.parquet(str(tmp_path / "keys")).count() == len(REGISTRY)
    with pytest.raises(SystemExit):
        main([*args, "ingest.nothing"])


def test_warehouse_can_be_recovered_from_lake(command, lake_root):
    write_lake_files(lake_root, [make_lake_file(root="owm")])
    assert "|city_comparison|1|1|" in command("rebuild --lake")[1]
    assert command("rebuild --lake")[0] == 1
    write_lake_files(
        lake_root,
        [make_lake_file(time=at(-24)), make_lake_file(time=at(-48), root="owm")],
    )
    assert command("stream --lake")[0] == 0
    repair_output = command("repair --lake")[1]
    assert (
        "|2025-07-01|1|0|true|1|0|1|" in repair_output
        and "|2025-07-02|1|1|false|" in repair_output
    )
    assert command("compact --lake")[0] == 0
