from datetime import datetime

import pytest

from fraudlens import cli
from fraudlens.models.scorecard import EXAMPLE_SCORECARD


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in cli.jobs().items())


def test_options_are_parsed_to_expected_types():
    parse_args = cli.build_parser().parse_args
    monitor_args = parse_args(
        [
            "flag_rate_monitor",
            "--data-dir",
            "d",
            "--start",
            "2025-03-01T06:00",
            "--highest",
            "0.1",
        ]
    )
    assert (monitor_args.start, monitor_args.end, monitor_args.highest) == (
        datetime(2025, 3, 1, 6),
        None,
        0.1,
    )
    predictor = "fraudlens.models.scorecard:EXAMPLE_SCORECARD"
    scoring_args = parse_args(
        ["score_with_supplied_model", "--data-dir", "d", "--predictor", predictor]
    )
    assert scoring_args.predictor is EXAMPLE_SCORECARD
    with pytest.raises(SystemExit):
        parse_args(["live_scoring", "--out", "o"])


def test_job_runs_with_cli_options(spark, tiny, tmp_path):
    options = [
        "--model-version",
        "v3",
        "--threshold",
        "0",
        "--out",
        f"{tmp_path}/out",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["batch_fraud_scoring", "--data-dir", tiny, *options])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert result.select("model_version", "fraud_flag").distinct().collect() == [
        ("v3", True)
    ]
    assert list(tmp_path.glob("out/scored_transactions/*/outcome=quarantined"))


def test_missing_model_exits_with_clear_error(spark, tiny):
    with pytest.raises(SystemExit, match="There is no model 'v9'"):
        cli.main(["score_request_bodies", "--data-dir", tiny, "--model-version", "v9"])
