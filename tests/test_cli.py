"""End-to-end CLI tests using the example project and synthetic downloads."""

import json
import shutil
from pathlib import Path

import pytest

from fieldcheck.cli import main
from fieldcheck.sources.project_files import read_project_file

PROJECT = Path(__file__).parents[1] / "examples" / "project" / "project.yml"
HEADER = "meta/instanceID,head_gender,num_household_members\n"
FIRST = "2025-01-01_02-00-00"
SECOND = "2025-02-01_02-00-00"


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Run a CLI command, assert its exit status and return its first JSON report or raw stdout."""

    def run(*args, status=0):
        common_args = [
            "--warehouse",
            tmp_path / "warehouse",
            "--project",
            PROJECT,
            "--json",
        ]
        assert main(list(map(str, [*common_args, *args])), spark) == status
        output = capsys.readouterr().out
        return json.loads(output.splitlines()[0]) if output.startswith("[") else output

    return run


def write_download(tmp_path, run_ts, records):
    folder = tmp_path / "downloads" / run_ts / "household_main" / "csv"
    folder.mkdir(parents=True)
    (folder / "1.csv").write_text(HEADER + records)
    return tmp_path / "downloads"


def test_project_files_are_read_in_order():
    project = read_project_file(PROJECT)
    assert project.minimum_pass_rate == 75
    assert (project.suite_of("household_x"), project.suite_of("wells")) == (
        "households",
        None,
    )
    assert [check.severity for check in project.checks("households")] == [
        "critical",
        "error",
        "error",
        "warning",
    ]
    assert project.missing_datasets(["wells"]) == ["households"]
    rules = project.rules(project.rule_set_of("household_x"))
    assert [rule.priority for rule in rules] == [1, 2, 3, 4, None]
    assert (rules[0].new_value, rules[-1].new_value) == (None, "")


def test_individual_commands_from_ingest_to_delivery(command, tmp_path):
    downloads_dir = write_download(tmp_path, FIRST, "u1, M ,3\nu2,female,4\n")
    assert command("ingest", downloads_dir, "--dry-run")[0]["submissions"] == 2
    assert not (tmp_path / "warehouse").exists()
    assert command("ingest", downloads_dir)[0]["status"] == "success"
    assert command("validate", "--values")[0]["failed_rows"] == 1
    assert (tmp_path / "warehouse" / "offending_values").exists()
    assert "delivery-00001" in command("followup", tmp_path / "team")
    assert command("publish", status=1) == []
    (draft_rules_path := tmp_path / "households.csv").write_text(
        "variable,rule_type,active\n"
    )
    assert [
        column["cells_affected"] for column in command("preview", draft_rules_path)
    ] == [0, 1, 0]
    command("clean", "--default-rules", "no_such_sheet", status=1)
    assert command("clean")[0]["cells_changed"] == 3
    assert command("status")[0]["waiting_records"] == 2
    assert command("publish", "--publisher", "field office")[0]["ready"]
    assert command("publications")[0]["publisher"] == "field office"
    assert command("dashboard")[0]["dataset_pass_rate"] == 100
    assert [
        column["lost_values"] for column in command("deliver", tmp_path / "out")
    ] == [0, 0, 0]
    results = command(
        "validate", "--csv-folder", tmp_path / "out", "--dataset", "household_main"
    )
    assert [result["outcome"] for result in results] == ["passed"] * 4


def test_full_run_quality_gate_force_and_rollback(command, tmp_path):
    command("run", write_download(tmp_path, FIRST, "u1,male,3\n"))
    downloads_dir = write_download(tmp_path, SECOND, "u1,male,3\n,male,2\n")
    assert "validate: failed" in command("run", downloads_dir, status=1)
    command("run", downloads_dir, "--force")
    assert command("status")[0]["live_records"] == 2
    assert command("rollback").startswith(f"{SECOND}: version {FIRST}")
    assert "refused" in command("rollback", "--to", FIRST, status=1)
    command("rollback", "--to", SECOND)
    assert [event["live_version"] for event in command("history")] == [
        FIRST,
        SECOND,
        SECOND,
        FIRST,
    ]


@pytest.mark.parametrize(
    ("right", "wrong"),
    [
        ("rules: households.csv", "rules: househods.csv"),
        ("rules: households.csv", "rules: households.xlsx"),
        ("suite: households", "suite: househods"),
    ],
)
def test_rejects_missing_rule_file_or_suite(spark, tmp_path, capsys, right, wrong):
    project_path = shutil.copytree(PROJECT.parent, tmp_path / "project") / PROJECT.name
    project_path.write_text(PROJECT.read_text().replace(right, wrong))
    downloads_dir = write_download(tmp_path, FIRST, "u1,male,3\n")
    args = [
        "--warehouse",
        tmp_path / "warehouse",
        "--project",
        project_path,
        "run",
        downloads_dir,
    ]
    assert main(list(map(str, args)), spark) == 1
    assert (
        "refused" in capsys.readouterr().err and not (tmp_path / "warehouse").exists()
    )
