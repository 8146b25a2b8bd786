import pytest

from fraudlens import cli
from fraudlens.llm import jobs
from fraudlens.llm.__main__ import main
from tests.llm.support import collect_column_by_id, documents


def test_every_job_has_command_with_help(capsys):
    for name in cli.discover_jobs(jobs):
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_runs_job_with_cli_options(spark, tmp_path):
    documents(spark, ["a\nb\nc", "a\nb\nd"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "deduplicated_lines",
            "--data-dir",
            str(tmp_path),
            "--min-lines",
            "2",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert collect_column_by_id(spark.read.parquet(f"{tmp_path}/result"), "text") == [
        "a\nb\nc",
        "d",
    ]
