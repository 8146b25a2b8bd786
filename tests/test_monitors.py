"""Test monitors at their exact thresholds and approximate results against their documented error bounds."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from fraudlens.operators import evaluation, fairness, predictions
from fraudlens.plans import (
    alerting,
    alerting_sql,
    data_quality,
    data_quality_sql,
    drift,
    drift_sql,
    endpoint,
    endpoint_sql,
    model_quality,
    model_quality_sql,
    training,
    training_sql,
)
from fraudlens.plans import fairness as fairness_jobs
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_df,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write skewed synthetic tables with most rows in one period, many tied values and scores clustered near zero."""
    rng = random.Random(3)

    def sample_timestamp():
        return rng.choice(
            [
                timestamp_at(seconds=rng.random()),
                timestamp_at(seconds=rng.random()),
                timestamp_at(minutes=rng.randrange(9)),
                timestamp_at(days=8),
            ]
        )

    def sample_amount(offset):
        return rng.choice(
            [rng.expovariate(0.004) + offset] * 6
            + [50.0, 50.0, -1.0, None, math.nan, math.inf]
        )

    labels = [rng.random() < 0.2 for _ in range(30_000)]
    log_rows = [
        {
            "inference_id": n,
            "captured_at": sample_timestamp(),
            "age": rng.choice(["30", "30", "30.0", " 31", "90", "n/a", None]),
            "transaction_value": sample_amount(20),
            "fraud_probability": rng.choice(
                [rng.random() * (1 + label) * 1e-9] * 5 + [0.0, 1.0, math.nan, None]
            ),
        }
        for n, label in enumerate(labels)
    ]
    messages = [
        {"message_id": str(n), "sent_at": sample_timestamp(), "body": "{}"}
        for n in range(600)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        inference_log=[
            *log_rows,
            *log_rows[:99],
            {
                "inference_id": -1,
                "captured_at": timestamp_at(days=20),
                "fraud_probability": 0.5,
            },
        ],
        ground_truth=[
            (n, int(label), timestamp_at(days=9))
            for n, label in enumerate([False, *labels], start=-1)
        ],
        training_export=[
            {
                "example_id": n,
                "age": rng.choice([30, 30, 40, None]),
                "transaction_value": sample_amount(0),
                "location": str(n % 900),
            }
            for n in range(30_000)
        ],
        endpoint_calls=[
            (n, sample_timestamp(), sample_amount(0), 200) for n in range(30_000)
        ],
        alert_batches=[(n, timestamp_at(), messages[n::60]) for n in range(60)],
    )


ORDER_DEPENDENT_JOBS = {
    drift.feature_ks: drift_sql.WEEKLY_KS_DISTANCES,
    drift.feature_drift_monitor: drift_sql.WEEKLY_STABILITY,
    data_quality.baseline_histograms: data_quality_sql.DECILE_BINS,
    model_quality.roc_auc: model_quality_sql.AUC_BY_VERSION,
    model_quality.model_quality_monitor: model_quality_sql.DAILY_MODEL_QUALITY,
    endpoint.latency_alarm: endpoint_sql.LATENCY_BY_MINUTE,
    alerting.batch_alerts: alerting_sql.DELIVERY_BATCHES,
    training.location_dictionary: training_sql.LOCATION_CODES,
}


@pytest.mark.parametrize("job", ORDER_DEPENDENT_JOBS)
def test_results_are_exact_when_skewed_groups_are_split(
    spark, crowded, small_blocks, job
):
    assert_matches_sql(job(spark, crowded), crowded, ORDER_DEPENDENT_JOBS[job])


def assert_near_rank(sorted_values, value, quantile):
    left_rank = np.searchsorted(sorted_values, value, "left")
    right_rank = np.searchsorted(sorted_values, value, "right")
    assert left_rank < right_rank
    assert (
        left_rank <= (quantile + 0.001) * len(sorted_values) + 1
        and right_rank >= (quantile - 0.001) * len(sorted_values) - 1
    )


def test_approximate_baseline_quantiles(spark, crowded):
    training_rows = read_table_rows(crowded, "training_export")
    result = data_quality.approx_baseline_quantiles(spark, crowded).collect()
    values = {
        name: np.sort(
            [
                row[name]
                for row in training_rows
                if row[name] is not None and math.isfinite(row[name])
            ]
        )
        for name in ("age", "transaction_value")
    }
    assert sorted(row[:3] for row in result) == [
        (name, p, len(values[name])) for name in values for p in range(1, 100)
    ]
    for row in result:
        assert_near_rank(values[row.feature], row.quantile_value, row.percent / 100)


def test_approximate_latency_percentiles(spark, crowded):
    latencies_by_hour = defaultdict(list)
    for call in read_table_rows(crowded, "endpoint_calls"):
        if call["latency_ms"] is not None and 0 <= call["latency_ms"] < math.inf:
            latencies_by_hour[
                call["called_at"].replace(minute=0, second=0, microsecond=0)
            ].append(call["latency_ms"])
    result = collect_rows(endpoint.approx_latency_percentiles(spark, crowded))
    assert {row["hour_start"]: row["timed_calls"] for row in result} == {
        hour: len(latencies_by_hour[hour]) for hour in latencies_by_hour
    }
    for row in result:
        for percentile in (50, 95, 99):
            assert_near_rank(
                np.sort(latencies_by_hour[row["hour_start"]]),
                row[f"p{percentile}_ms"],
                percentile / 100,
            )


def assert_last_column_within(result_df, expected_table, tolerance):
    actual = {row[:-1]: row[-1] for row in result_df.collect()}
    expected = [
        tuple(row.values())
        for row in expected_table.select(result_df.columns).to_pylist()
    ]
    assert actual == pytest.approx(
        {row[:-1]: row[-1] for row in expected}, abs=tolerance
    )


def test_approximate_auc(spark, crowded, small):
    for data in (crowded, small):
        assert_last_column_within(
            model_quality.approx_roc_auc(spark, data),
            run_sql(data, model_quality_sql.AUC_BY_WEEK),
            0.002,
        )


def test_approximate_ks(spark, crowded, small):
    for data in (crowded, small):
        assert_last_column_within(
            drift.approx_feature_ks(spark, data),
            run_sql(data, drift_sql.DAILY_KS_DISTANCES),
            0.003,
        )


def test_auc_matches_brute_force_pair_counting(spark, any_blocks):
    rng = random.Random(5)
    rows = [(rng.randrange(2), rng.randrange(300) / 300) for _ in range(900)]
    pair_counts_df = evaluation.count_auc_pairs(
        make_df(spark, "label int, score double", rows), [], "score"
    )
    assert pair_counts_df.selectExpr(
        evaluation.metric("auc")
    ).first().auc == pytest.approx(brute_force.auc(*zip(*rows)))


def test_flag_rate_bounds_are_inclusive(spark):
    counts_by_day = {
        "low": (1, 201),
        "lowest": (1, 200),
        "highest": (1, 20),
        "high": (1, 19),
        "silent": (0, 0),
    }
    rows = [
        (day, n < flagged_count)
        for day, (flagged_count, row_count) in counts_by_day.items()
        for n in range(row_count)
    ] + [("silent", None)]
    flag_rates_df = predictions.flag_rates(
        make_df(spark, "day string, fraud_flag boolean", rows), "day"
    )
    expected = {
        "low": "low",
        "lowest": "ok",
        "highest": "ok",
        "high": "high",
        "silent": "no_data",
    }
    assert dict(flag_rates_df.select("day", "status").collect()) == expected


def test_metric_exactly_at_tolerance_is_not_a_violation(spark):
    schema = "day int, positives bigint, negatives bigint, half_wins bigint, tp bigint, fp bigint"
    constraints = evaluation.build_quality_constraints(
        make_df(spark, schema, [(0, 100, 100, 16_000, 80, 0)]), 0.05
    )
    daily_counts_df = make_df(
        spark,
        schema,
        [
            (1, 100, 100, 15_000, 75, 0),
            (2, 100, 100, 14_999, 74, 9),
            (3, 0, 5, 0, 0, 0),
        ],
    )
    violations_df = evaluation.with_violated_metrics(
        daily_counts_df, constraints
    ).select("day", "violated")
    assert dict(violations_df.collect()) == {
        1: [],
        2: ["auc", "precision", "recall"],
        3: [],
    }


def test_sweep_counts_scores_equal_to_threshold_as_alerts(spark):
    scores = [p / 100 for p in range(50, 101)] + [
        math.nextafter(p / 100, 0) for p in range(50, 101)
    ]
    captures_df = make_df(
        spark,
        "fraud_flag boolean, fraud_probability double, label int",
        [(True, score, 1) for score in scores],
    )
    alert_counts = dict(
        evaluation.sweep_thresholds(captures_df)
        .select("threshold_pct", "alerts")
        .collect()
    )
    assert alert_counts == {
        p: sum(score >= p / 100 for score in scores) for p in range(50, 101)
    }


def make_gender_group_rows(week, **groups):
    return [
        {
            "captured_at": timestamp_at(weeks=week),
            "gender": gender,
            "fraud_flag": n < flagged_count,
        }
        for gender, (flagged_count, row_count) in groups.items()
        for n in range(row_count)
    ]


def test_bias_alarm_thresholds_are_exact(spark):
    rows = make_gender_group_rows(
        0, male=(8, 10), female=(9, 10)
    ) + make_gender_group_rows(1, male=(4, 100), female=(5, 100))
    rows += make_gender_group_rows(
        2, male=(3, 100), female=(5, 100)
    ) + make_gender_group_rows(3, male=(1, 1))
    report_df = fairness.with_bias_alarm(
        fairness.compute_group_metrics(make_df(spark, "inference_log", rows))
    )
    alarms = [
        row.alarm for row in report_df.orderBy("week_start", "group_name").collect()
    ]
    assert alarms == [True, True, False, False, False, True, False]


def test_bootstrap_intervals_match_row_resampling(spark, tmp_path):
    week_rows = make_gender_group_rows(0, male=(30, 200), female=(150, 300))
    log_rows = [
        row | {"inference_id": n}
        for n, row in enumerate(week_rows + make_gender_group_rows(1, other=(1, 2)))
    ]
    data = write_tables(
        tmp_path,
        inference_log=log_rows,
        training_export=[{"example_id": n, **row} for n, row in enumerate(week_rows)],
    )
    first_run, second_run = (
        sorted(fairness_jobs.bias_bootstrap_interval(spark, data).collect())
        for _ in range(2)
    )
    assert first_run == second_run

    sample_indices = np.random.default_rng(0).integers(
        len(week_rows), size=(10_000, len(week_rows))
    )
    is_male, is_flagged = (
        np.array(values)[sample_indices]
        for values in zip(
            *((row["gender"] == "male", row["fraud_flag"]) for row in week_rows)
        )
    )
    group_rate = is_flagged.mean(axis=1, where=is_male)
    rest_rate = is_flagged.mean(axis=1, where=~is_male)
    bootstrap_metrics = {
        "dppl": rest_rate - group_rate,
        "disparate_impact": group_rate / rest_rate,
        "tvd": abs(rest_rate - group_rate),
        "imbalance": 1 - 2 * is_male.mean(axis=1),
    }
    for row in first_run:
        if row.group_name == "male":
            low, high = np.percentile(bootstrap_metrics[row.metric], [2.5, 97.5])
            assert (row.low, row.high) == pytest.approx(
                (low, high), abs=(high - low) / 10
            )
            assert row.alarm == (row.metric != "imbalance")
        elif row.week_start == date(2025, 5, 5) and row.metric != "imbalance":
            assert (row.estimate, row.low, row.high, row.alarm) == (
                None,
                None,
                None,
                False,
            )


def test_reports_emit_rows_when_baseline_and_scores_are_missing(spark, tmp_path):
    data = write_tables(
        tmp_path,
        inference_log=[
            {
                "inference_id": 1,
                "captured_at": timestamp_at(),
                "age": "30",
                "gender": "x",
            }
        ],
    )
    baseline_df = data_quality.build_monitor_baseline(spark, data).select(
        "present", "completeness", "mean"
    )
    assert baseline_df.collect() == [(0, None, None)] * 9
    completeness_df = data_quality.check_completeness(spark, data).select(
        "baseline_completeness", "violation"
    )
    assert completeness_df.collect() == [(None, False)] * 9
    assert (
        data_quality.check_value_ranges(spark, data).select("below", "above").collect()
        == [(0, 0)] * 2
    )
    assert data_quality.data_quality_monitor(spark, data).first()[1:] == (
        1,
        0,
        0,
        0,
        1,
        True,
    )
    sweep_df = model_quality.alert_threshold_sweep(spark, data)
    assert sorted(sweep_df.collect()) == [
        (percent, 0, 0, 0, None, None) for percent in range(50, 101)
    ]
