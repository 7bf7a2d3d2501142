"""End-to-end CLI tests, from raw source files to the silver table."""

from __future__ import annotations

import json

import pytest

from tests.support import assert_same_rows, at, table
from wakeline.cli import main
from wakeline.plans import inputs, upkeep
from wakeline.plans.catalog import JOBS
from wakeline.schemas import BRONZE_SCHEMA
from wakeline.sources.tables import DataFolder


@pytest.fixture
def site(tmp_path):
    """Create a directory with fake feed responses and single-row lookup tables."""
    report = {
        "imo": 7,
        "destinationFromAIS": "XA ONE > XA TWO",
        "position": {"latitude": 1.2, "longitude": 2, "navigationalStatus": 5},
    }
    (tmp_path / "responses" / "fleet").mkdir(parents=True)
    (tmp_path / "responses" / "fleet" / "1.json").write_text(
        json.dumps([report, {"imo": 0}], indent=1)
    )
    (tmp_path / "responses" / "fleet" / "2.json").write_text("[{")
    (tmp_path / "codes.csv").write_text("Country,Location,Name\nXA,TWO,Second\n")
    (tmp_path / "ports.json").write_text(
        json.dumps(
            [{"CITY": "Alpha", "COUNTRY": "X", "LATITUDE": 1, "LONGITUDE": 2}], indent=1
        )
    )
    return tmp_path


def test_stages_run_individually_and_are_idempotent(spark, site):
    commands = [
        f"publish --snapshots {site}/responses --raw-responses --topic {site}/topic --failed-polls {site}/failed",
        f"ingest --topic {site}/topic --bronze {site}/bronze",
        f"enrich --bronze {site}/bronze --silver {site}/silver --last-leg "
        f"--location-codes {site}/codes.csv --ports {site}/ports.json",
    ]
    for command in commands * 2:
        main(
            [
                *command.split(),
                "--checkpoint",
                f"{site}/checkpoints/{command.split()[0]}",
            ]
        )
    assert_same_rows(
        spark.read.parquet(f"{site}/silver").select(
            "imo", "destination", "current_port"
        ),
        [(7, "Second", "Alpha - X")],
    )
    assert_same_rows(
        spark.read.parquet(f"{site}/failed").select("outcome"), [("unreadable",)]
    )


def test_closest_approach_silver_is_written_in_requested_format(spark, site):
    near, far = (
        json.dumps({"imo": 7, "position": {"latitude": latitude, "longitude": 2}})
        for latitude in (1.1, 1.5)
    )
    table(spark, BRONZE_SCHEMA, [("7", far, at(0)), ("7", near, at(0))]).write.orc(
        f"{site}/bronze"
    )
    table_args = f"--bronze {site}/bronze --silver {site}/silver --checkpoint {site}/checkpoint --format orc"
    main(
        f"enrich {table_args} --closest-only --location-codes {site}/codes.csv --ports {site}/ports.json".split()
    )
    assert_same_rows(
        spark.read.orc(f"{site}/silver").select("imo", "latitude"), [(7, 1.1)]
    )


def test_new_checkpoint_for_existing_table_fails_fast(spark, site):
    table(spark, BRONZE_SCHEMA, [("7", "{}", at(0))]).write.parquet(f"{site}/bronze")
    (site / "silver" / "batch=0").mkdir(parents=True)
    table_args = (
        f"--bronze {site}/bronze --silver {site}/silver --checkpoint {site}/checkpoint"
    )
    with pytest.raises(SystemExit, match="start both anew"):
        main(
            f"enrich {table_args} --closest-only --location-codes {site}/codes.csv --ports {site}/ports.json".split()
        )
    assert not (site / "checkpoint").exists()


def test_system_command_end_to_end(spark, site, capsys):
    main(f"import-codes --source {site}/codes.csv --table {site}/codes".split())
    main(f"import-ports --source {site}/ports.json --table {site}/ports".split())
    lookup_args = f"--location-codes {site}/codes --ports {site}/ports --last-leg"
    main(
        f"system --snapshots {site}/responses --raw-responses {lookup_args} --folder {site}/system".split()
    )
    export_df = spark.read.json(capsys.readouterr().out.strip())
    markers_df = export_df.select(
        "imo", "destination", "current_port", "color", "n_reports"
    )
    assert_same_rows(markers_df, [(7, "Second", "Alpha - X", "#ea580c", 1)])


def test_jobs_read_silver_table_written_by_system_command(spark, site):
    updated_report = {
        "imo": 7,
        "position": {"latitude": 3, "longitude": 4, "timeStamp": "2025-03-01T00:00:00"},
    }
    (site / "responses" / "fleet" / "3.json").write_text(
        json.dumps([updated_report, {"imo": 8}])
    )
    lookup_args = f"--location-codes {site}/codes.csv --ports {site}/ports.json"
    main(
        f"system --snapshots {site}/responses --raw-responses {lookup_args} --folder {site}/system".split()
    )
    for job in ("fleet_overview", "vessel_trails --imo 7"):
        main(
            f"run {job} --data {site} --history {site}/system/silver --save {site}/{job.split()[0]}".split()
        )
    assert_same_rows(
        spark.read.parquet(f"{site}/fleet_overview").select("imo", "latitude"),
        [(7, 3.0), (8, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{site}/vessel_trails").select("imo", "seq", "latitude"),
        [(7, 1, 1.2)],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("compact_history", "history"),
        ("refresh_current_ports", "history"),
        ("merge_reports_into_history", "silver"),
    ],
)
def test_maintenance_job_output_is_readable_as_history(
    spark, awkward, tmp_path, job, table
):
    original_df = inputs.history(spark, awkward)
    row_counts = [JOBS[job](spark, awkward, str(tmp_path)).count() for _ in range(2)]
    history_df = inputs.history(
        spark, DataFolder(awkward, {"position_history": f"{tmp_path}/{table}"})
    )
    expected = {
        "compact_history": row_counts[0],
        "merge_reports_into_history": original_df.count() + row_counts[0],
    }
    assert (
        history_df.dtypes == original_df.dtypes
        and history_df.count() == expected.get(job, original_df.count())
    )


@pytest.mark.parametrize(
    "command", ["run forecast_port_traffic --data d", "run vessel_history --data d"]
)
def test_misleading_commands_exit_with_usage_error(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


def test_lookup_tables_load_from_parquet(spark, awkward):
    assert_same_rows(
        upkeep.load_ports(spark, f"{awkward}/ports.parquet"),
        inputs.ports(spark, awkward),
    )
    codes = upkeep.load_location_codes(spark, f"{awkward}/location_codes.parquet")
    assert_same_rows(codes, inputs.location_codes(spark, awkward))


def test_job_parameters_are_exposed_as_cli_options(spark, awkward, tmp_path):
    main(
        [
            "run",
            "search_vessels",
            "--data",
            awkward,
            "--texts",
            "zed",
            "",
            "--save",
            f"{tmp_path}/found",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/found"),
        JOBS["search_vessels"](spark, awkward, ["zed", ""]),
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_help_includes_docstring(capsys, name):
    with pytest.raises(SystemExit):
        main(["run", name, "--help"])
    assert " ".join(JOBS[name].__doc__.split()[:3]) in capsys.readouterr().out


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    ] == list(JOBS)
