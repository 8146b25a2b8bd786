"""Check that stored tables stay consistent across job reruns, overlapping runs and crashes."""

from datetime import date

import pytest

from fraudlens import session
from fraudlens.plans import archive, data_quality, drift, inputs
from fraudlens.sources.keyed_table import KeyedTable
from fraudlens.sources.reports import (
    get_current_path,
    read_result,
    replace_table,
    overwrite_text,
)
from fraudlens.sources.timed_table import get_inference_archive
from fraudlens.sources.versions import TableVersions
from tests.support import timestamp_at, make_df, collect_rows, write_tables

KEYED_SCHEMA = "key string, version int, note string"


def captures(spark, *hours):
    return make_df(
        spark,
        "inference_log",
        [(round(hour * 100), timestamp_at(hours=hour)) for hour in hours],
    )


def test_keyed_table_merges_in_any_order_and_compacts(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), KEYED_SCHEMA, ("key",), ("version",), compact_every=2
    )
    assert table.read(spark).collect() == []
    latest_rows = [("a", 3, None), ("b", 1, "new")]
    for batch in (
        [("a", 2, "first"), ("a", 1, "older")],
        latest_rows,
        latest_rows,
        [("a", 0, "late")],
        [],
    ):
        table.merge(make_df(spark, KEYED_SCHEMA, batch))
    assert sorted(table.read(spark).collect()) == latest_rows
    assert len(TableVersions(spark, table.path).superseded()) == 4


def test_keyed_table_ignores_uncommitted_write(spark, tmp_path):
    table = KeyedTable(str(tmp_path), KEYED_SCHEMA, ("key",), ("version",))
    table.merge(make_df(spark, KEYED_SCHEMA, [("a", 1, "kept")]))
    make_df(spark, KEYED_SCHEMA, [("a", 9, "half written")]).write.parquet(
        f"{tmp_path}/0000000002-snapshot"
    )
    table.merge(make_df(spark, KEYED_SCHEMA, [("b", 1, "after")]))
    assert sorted(table.read(spark).collect()) == [("a", 1, "kept"), ("b", 1, "after")]


def test_archive_deduplicates_captures_and_prunes_partitions(spark, tmp_path):
    table = get_inference_archive(str(tmp_path / "log"))
    assert table.read(spark).count() == 0
    for hours in ((-30, -1.5, -0.5, 0.25), (0.25, 0.5, 1, 40), (), (-30, 40)):
        table.append(captures(spark, *hours))
    assert sorted(row.inference_id for row in table.read(spark).collect()) == [
        -3000,
        -150,
        -50,
        25,
        50,
        100,
        4000,
    ]

    cross_month_df = table.read(spark, timestamp_at(hours=-1.25), timestamp_at(hours=1))
    assert sorted(row.inference_id for row in cross_month_df.collect()) == [-50, 25, 50]
    partitions = {
        path.partition("year=2025/")[2].rpartition("/")[0]
        for path in cross_month_df.inputFiles()
    }
    assert partitions == {
        "month=4/day=30/hour=22",
        "month=4/day=30/hour=23",
        "month=5/day=1/hour=0",
    }


def test_monitors_read_only_requested_archive_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        inference_log=[(hour, timestamp_at(hours=hour)) for hour in range(4)],
    )
    archive.archive_inference_log(spark, data_dir, out=str(tmp_path))
    captures_df = inputs.captures(
        spark, str(tmp_path), within=(timestamp_at(hours=2), timestamp_at(hours=3))
    )
    assert (len(captures_df.inputFiles()), captures_df.first().inference_id) == (1, 2)


def test_failed_rerun_preserves_previous_result(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_result(spark, str(tmp_path))
    first_version_df = replace_table(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="half way"):
        replace_table(
            spark.range(9).selectExpr("IF(id = 5, raise_error('half way'), id) AS id"),
            str(tmp_path),
        )
    assert read_result(spark, str(tmp_path)).count() == 1
    replace_table(spark.range(3), str(tmp_path))
    assert (read_result(spark, str(tmp_path)).count(), first_version_df.count()) == (
        3,
        1,
    )


def test_hot_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = get_inference_archive(str(tmp_path / "log"))
    table.append(
        make_df(
            spark,
            "inference_log",
            [(inference_id, timestamp_at()) for inference_id in range(800)],
        )
    )
    assert len(table.read(spark).inputFiles()) > 4


def test_retention_lists_only_fully_expired_partitions(spark, tmp_path):
    log_rows = [
        (1, timestamp_at(minutes=-1)),
        (2, timestamp_at(minutes=30)),
        (3, timestamp_at(minutes=31)),
        (4, timestamp_at(days=91)),
    ]
    data_dir = write_tables(tmp_path / "data", inference_log=log_rows)
    counts_df = archive.apply_retention(
        spark, data_dir, out=str(tmp_path), as_of=timestamp_at(days=90, minutes=30)
    )
    assert sorted(row[1:] for row in counts_df.collect()) == [
        (date(2025, 4, 30), 0, 1),
        (date(2025, 5, 1), 1, 1),
    ]
    assert read_result(spark, f"{tmp_path}/live/inference_log").select(
        "inference_id"
    ).collect() == [(3,)]
    expired_partitions = read_result(spark, f"{tmp_path}/expired_log_folders").collect()
    assert expired_partitions == [
        (f"{data_dir}/inference_log.parquet/year=2025/month=4/day=30/hour=23",)
    ]


def test_rerun_overwrites_only_days_in_range(spark, tmp_path):
    def make_log_rows(flag):
        return [
            {
                "inference_id": day,
                "captured_at": timestamp_at(days=day),
                "fraud_flag": flag,
            }
            for day in (-1, 0, 1, 2)
        ]

    drift.flag_rate_monitor(
        spark,
        write_tables(tmp_path / "first", inference_log=make_log_rows(False)),
        out=str(tmp_path),
    )
    revised_dir = write_tables(tmp_path / "second", inference_log=make_log_rows(True))
    assert (
        drift.flag_rate_monitor(
            spark,
            revised_dir,
            out=str(tmp_path),
            start=timestamp_at(hours=30),
            end=timestamp_at(hours=31),
        ).count()
        == 1
    )
    flag_rates_df = read_result(spark, f"{tmp_path}/flag_rates").orderBy("capture_date")
    assert [row.status for row in flag_rates_df.collect()] == [
        "low",
        "low",
        "high",
        "low",
    ]


def test_rerun_clears_hour_with_no_remaining_captures(spark, tmp_path):
    training_rows = [{"example_id": 1}]
    log_rows = [(hour, timestamp_at(hours=hour)) for hour in range(3)]
    for name, rows, time_range in (
        ("first", log_rows, {}),
        ("second", [], {"start": timestamp_at(hours=1), "end": timestamp_at(hours=2)}),
    ):
        data_dir = write_tables(
            tmp_path / name, training_export=training_rows, inference_log=rows
        )
        data_quality.data_quality_monitor(
            spark, data_dir, out=str(tmp_path), **time_range
        )
    report_rows = collect_rows(read_result(spark, f"{tmp_path}/data_quality_report"))
    assert sorted(row["hour_start"] for row in report_rows) == [
        timestamp_at(),
        timestamp_at(hours=2),
    ]


def test_text_output_is_escaped_to_prevent_line_injection(spark, tmp_path):
    overwrite_text(make_df(spark, "line string", [("a\nb\r\\n",)]), str(tmp_path))
    assert spark.read.text(get_current_path(spark, str(tmp_path))).collect() == [
        (r"a\nb\r\\n",)
    ]


def test_quality_report_lists_violations_and_rerun_clears_them(spark, tmp_path):
    training_rows = [
        {"example_id": 1, "age": 30, "gender": "male", "transaction_value": 5.0}
    ]
    clean_row = {
        "inference_id": 1,
        "captured_at": timestamp_at(),
        "age": "30",
        "gender": "male",
        "transaction_value": 5.0,
    }
    dirty_row = clean_row | {
        "age": "31",
        "gender": "Male",
        "tenure_months": "n/a",
        "transaction_value": None,
    }
    data_quality.build_monitor_baseline(
        spark,
        write_tables(tmp_path / "export", training_export=training_rows),
        out=str(tmp_path),
    )

    def collect_violations(name, capture):
        data_dir = write_tables(tmp_path / name, inference_log=[capture])
        data_quality.data_quality_monitor(
            spark, data_dir, out=str(tmp_path), baseline=f"{tmp_path}/baseline"
        )
        (report_row,) = collect_rows(
            read_result(spark, f"{tmp_path}/data_quality_report")
        )
        return {
            violation["check"]: violation["feature"]
            for violation in report_row["violations"]
        }

    expected = {
        "completeness": "transaction_value",
        "type": "tenure_months",
        "range": "age",
        "category": "gender",
    }
    assert collect_violations("dirty", dirty_row) == expected
    assert collect_violations("clean", clean_row) == {}


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(
    spark, setting, tmp_path
):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.ensure_shared_dir(spark)
    setting("spark.checkpoint.dir", str(tmp_path))
    assert session.resolve_output_dir(spark).startswith(f"{tmp_path}/")
    assert session.resolve_output_dir(spark) != session.resolve_output_dir(spark)


def test_cluster_requires_checkpoint_dir(spark, setting, monkeypatch):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", "")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_shared_dir(spark)
