"""Test physical plan properties that affect performance on large tables."""

import pytest

from fraudlens.plans import (
    activity,
    alerting,
    customers,
    drift,
    model_quality,
    requests,
    scoring,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_plans(setting, small_blocks):
    setting("spark.sql.maxMetadataStringLength", 2000)


@pytest.mark.parametrize(
    "job",
    [
        activity.rolling_activity,
        scoring.encode_features,
        requests.parse_requests,
        alerting.render_alerts,
        drift.feature_ks,
    ],
)
def test_non_model_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, tiny, job
):
    plan = get_executed_plan(job(spark, tiny))
    assert not [
        operator
        for operator in (
            "Python",
            "InArrow",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
        )
        if operator in plan
    ]


def test_scoring_udf_runs_once_when_filtering_on_its_output(spark, tiny):
    flagged_df = scoring.score_with_supplied_model(spark, tiny).filter("fraud_flag")
    assert get_executed_plan(flagged_df).count("ArrowEvalPython") == 1


def test_enrichment_scans_shuffles_and_sorts_transactions_once(spark, tiny):
    lines = get_executed_plan(customers.enrich_as_of(spark, tiny)).splitlines()
    assert sum("transactions.parquet" in line for line in lines) == 1
    lines_above_scan = lines[
        : next(
            index for index, line in enumerate(lines) if "transactions.parquet" in line
        )
    ]
    assert sum("Exchange" in line for line in lines_above_scan) == 1
    assert sum("Sort [" in line for line in lines_above_scan) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    (scan,) = (
        line
        for line in get_executed_plan(
            model_quality.join_ground_truth(spark, tiny)
        ).splitlines()
        if "inference_log" in line
    )
    assert "LessThanOrEqual(captured_at" in scan
    assert (
        "ReadSchema: struct<inference_id:bigint,captured_at:timestamp,fraud_probability:double>"
        in scan
    )


def test_per_message_attempt_limit_is_applied_before_shuffle(spark, tiny):
    assert ", 3, Partial" in get_executed_plan(alerting.retry_dead_letter(spark, tiny))


def test_rolling_activity_scans_twice_when_customers_are_split_into_blocks(spark, tiny):
    assert (
        get_executed_plan(activity.rolling_activity(spark, tiny)).count(
            "transactions.parquet"
        )
        == 2
    )
