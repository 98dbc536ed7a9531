"""Tests for the corpus command-line interface."""

import inspect

import pytest
from pyspark.errors import AnalysisException

from stintlake.llm import cli
from tests.llm.corpus import collect_sorted_rows, write_documents


@pytest.mark.parametrize("job", cli.COMMANDS)
def test_command_arguments_match_job_signature(job):
    _, *parameters = inspect.signature(job).parameters.values()
    required_args = ["1" for param in parameters if param.default is param.empty]
    parsed_args = vars(
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), *required_args])
    )
    assert parsed_args.pop("job") is job
    assert set(parsed_args) == {"master", *(param.name for param in parameters)}


def test_command_writes_cleaned_text_and_fails_if_output_exists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    input_path = write_documents(
        tmp_path / "in.parquet",
        [(1, "menu\none", None, "a"), (2, "two\nmenu", None, "b")],
    )
    argv = ["boilerplate", input_path, str(tmp_path / "out"), "--min-sites", "2"]
    cli.main(argv)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "text"
    ) == [(1, "one"), (2, "two")]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
