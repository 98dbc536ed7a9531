"""Tests for the command-line interface."""

import inspect
import json

import pytest

from stintlake import cli
from tests.building import values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_arguments_match_job_signature(name):
    command = cli.COMMANDS[name]
    inspect.signature(command.job).bind(
        "session", *command.places, **dict.fromkeys(command.options)
    )


def test_readiness_report_sets_exit_code(awkward_dir, tmp_path, capsys):
    assert cli.main(["readiness", awkward_dir, str(tmp_path)]) == 1
    assert cli.main(["readiness", awkward_dir, str(tmp_path), "--min-races", "1"]) == 0
    assert "telemetry_available" in capsys.readouterr().out


def test_query_output_table_can_be_compacted(spark, awkward_dir, tmp_path, capsys):
    assert (
        cli.main(["query", awkward_dir, str(tmp_path), "--name", "column_expectations"])
        == 0
    )
    assert cli.main(["compact", f"{tmp_path}/column_expectations"]) == 0
    assert "/replaced" in capsys.readouterr().out
    assert values(
        spark.read.parquet(f"{tmp_path}/column_expectations"), "rule_no"
    ) == list(range(1, 9))


def test_train_task_uses_given_hyperparameters(awkward_dir, tmp_path):
    options = ["--task-name", "tire_degradation", "--trees", "2", "--max-depth", "3"]
    assert cli.main(["train-task", awkward_dir, str(tmp_path), *options]) == 0
    hyperparameters = json.loads(
        (tmp_path / "tire_degradation/v1/model.json").read_text()
    )["settings"]
    assert (
        hyperparameters["maxIter"],
        hyperparameters["maxDepth"],
        hyperparameters["stepSize"],
    ) == (2, 3, 0.05)
