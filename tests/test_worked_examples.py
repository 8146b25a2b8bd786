"""Boundary-case tests that check jobs against hand-computed results on small synthetic tables."""

import math
from datetime import date

import pytest

from fraudlens.functions.clock import EPOCH
from fraudlens.models import store
from fraudlens.plans import (
    activity,
    alerting,
    drift,
    endpoint,
    fairness,
    incidents,
    model_quality,
    scoring,
)
from fraudlens.sources.reports import read_result
from tests.support import timestamp_at, collect_rows, write_tables

# Days from the start of the synthetic data to its first Monday.
MONDAY_OFFSET_DAYS = 4


def values(df, order_by, *columns):
    rows = [
        tuple(row.values())
        for row in collect_rows(df.orderBy(*order_by.split()).select(*columns))
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def captures(*rows):
    return [
        {"inference_id": n, "captured_at": timestamp_at(days=MONDAY_OFFSET_DAYS)} | row
        for n, row in enumerate(rows)
    ]


def test_endpoint_alarms(spark, tmp_path):
    latency_cases = [(minute, 500.5, 200) for minute in (0, 1, 3, 4, 5, 6)] + [
        (7, 500.0, 200)
    ]
    error_cases = (
        [(10, None, 500)] * 5
        + [(10, None, 499), (10, None, 600)]
        + [(11, None, 599)] * 6
        + [(30, None, 200)]
    )
    calls = [
        (n, timestamp_at(minutes=minute), *rest)
        for n, (minute, *rest) in enumerate(latency_cases + error_cases)
    ]
    data = write_tables(tmp_path, endpoint_calls=calls + calls[7:9])

    latency = values(
        endpoint.latency_alarm(spark, data), "minute_start", "breach", "alarm"
    )
    assert latency == [(True, False)] * 4 + [(True, True)] * 2 + [(False, False)]
    errors_df = endpoint.error_alarm(spark, data).filter("server_errors > 0")
    assert values(errors_df, "minute_start", "server_errors", "alarm") == [
        (5, False),
        (6, True),
    ]
    volume = values(
        endpoint.volume_drop_alarm(spark, data), "period_start", "calls", "alarm"
    )
    assert volume == [
        (4, False),
        (3, False),
        (13, False),
        (0, False),
        (0, False),
        (0, True),
        (1, True),
    ]


def test_endpoint_incidents_with_call_at_unix_epoch(spark, tmp_path):
    calls = [
        (timestamp_at(minutes=minute), 900.0, 500 if minute == 1 else 200)
        for minute in range(4)
        for _ in range(6)
    ]
    data = write_tables(
        tmp_path,
        endpoint_calls=[
            (n, *call) for n, call in enumerate([(EPOCH, 900.0, 200), *calls])
        ],
    )
    actual = values(
        endpoint.endpoint_health_monitor(spark, data),
        "alarm_name",
        "started_at",
        "ended_at",
        "periods",
    )
    assert actual == [
        (timestamp_at(minutes=1), timestamp_at(minutes=2), 1),
        (timestamp_at(minutes=2), timestamp_at(minutes=4), 2),
        (
            EPOCH.replace(minute=10),
            timestamp_at(),
            timestamp_at().timestamp() // 300 - 2,
        ),
    ]


def test_drift_is_marked_sustained_from_day_15(spark, tmp_path):
    daily_rows = [
        {
            "captured_at": timestamp_at(days=day),
            "fraud_flag": True,
            "fraud_probability": 0.9,
        }
        for day in range(1, 16)
    ]
    data = write_tables(
        tmp_path,
        inference_log=captures(
            {"captured_at": timestamp_at(), "fraud_probability": 0.1}, *daily_rows
        ),
    )
    assert values(drift.sustained_breach(spark, data), "capture_date", "sustained") == [
        False
    ] * 15 + [True]
    shifts_df = drift.sustained_score_shift(
        spark, data, baseline_end=timestamp_at(days=1)
    )
    assert values(shifts_df, "capture_date", "sustained") == [False] * 14 + [True]
    means = values(drift.rolling_score_mean(spark, data), "capture_date", "mean_7d")
    assert [means[day] for day in (0, 1, 6, 7)] == pytest.approx(
        [0.1, 0.5, 5.5 / 7, 0.9]
    )
    buckets_df = drift.score_distribution(
        spark, data, baseline_end=timestamp_at(days=1)
    ).filter("captures > 0")
    assert values(buckets_df, "week_start", "bucket", "captures") == [
        (9, 3),
        (9, 7),
        (9, 5),
    ]


def test_drift_and_imbalance_against_training_baseline(spark, tmp_path):
    training_rows = [
        {"example_id": n, "gender": ("male", "female")[n % 2], "age": 20 + n}
        for n in range(4)
    ]
    inferences = captures(
        *({"gender": "male" if n else "female", "age": str(22 + n)} for n in range(4))
    )
    data = write_tables(
        tmp_path,
        training_export=training_rows,
        inference_log=[row | {"fraud_flag": False} for row in inferences],
    )
    (psi,) = values(
        drift.feature_drift_monitor(spark, data).filter("feature = 'gender'"),
        "feature",
        "psi",
    )
    assert psi == pytest.approx(0.25 * math.log(1.5) - 0.25 * math.log(0.5))
    (ks_row,) = collect_rows(drift.feature_ks(spark, data).filter("feature = 'age'"))
    assert [value for value in ks_row.values() if isinstance(value, float)] == [0.5]
    imbalance = values(
        fairness.group_imbalance(spark, data),
        "group_name",
        "imbalance",
        "baseline_imbalance",
        "alarm",
    )
    assert imbalance == [(0.5, 0, True), (-0.5, 0, True)]


def test_psi_includes_all_equally_rare_locations(spark, tmp_path):
    training_rows = [{"example_id": n, "location": f"place {n}"} for n in range(100)]
    inferences = captures(*({"location": f"place {n}"} for n in range(40, 140)))
    data = write_tables(
        tmp_path, training_export=training_rows, inference_log=inferences
    )
    (psi,) = values(
        drift.feature_drift_monitor(spark, data).filter("feature = 'location'"),
        "feature",
        "psi",
    )
    num_removed, num_added = 40, 40
    assert psi == pytest.approx(
        (num_removed + num_added) * (0.01 - 1e-6) * math.log(0.01 / 1e-6)
    )


def test_ground_truth_with_tied_timestamps_and_revised_labels(spark, tmp_path):
    label_ts = timestamp_at(days=MONDAY_OFFSET_DAYS + 1)
    labels = [
        (0, 0, label_ts),
        (0, 1, label_ts),
        (1, 1, label_ts),
        (1, 0, timestamp_at(days=9)),
        (2, 1, label_ts),
        (2, -1, timestamp_at(days=9)),
    ]
    inferences = captures(
        *({"fraud_probability": probability} for probability in (0.5, 0.58, 0.49, 1.0))
    )
    data = write_tables(tmp_path, inference_log=inferences, ground_truth=labels)
    assert values(
        model_quality.ground_truth_merge(spark, data), "inference_id", "label"
    ) == [1, 0, 1]
    as_of_df = model_quality.join_ground_truth(spark, data, as_of=label_ts)
    assert values(as_of_df, "inference_id", "label") == [1, 1, 1, None]
    assert values(
        model_quality.precision_recall(spark, data), "tp", "tp", "fp", "fn", "tn"
    ) == [(1, 1, 1, 0)]
    buckets = values(
        model_quality.score_calibration(spark, data), "bucket", "bucket", "gap", "alarm"
    )
    assert buckets == [(4, pytest.approx(0.51), True), (5, pytest.approx(-0.04), False)]


def test_model_versions_are_compared_on_same_inferences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_NODES", 1)
    leaves = [
        (version, 0, 0, "leaf", "", 0.0, [], False, -1, -1, value)
        for version, value in (("v4", -1.0), ("v5", 0.0))
    ]
    inferences = captures({"fraud_flag": True}, {"fraud_flag": False}, {})
    data = write_tables(
        tmp_path,
        model_nodes=leaves,
        inference_log=inferences,
        ground_truth=[(0, 1, timestamp_at()), (1, 0, timestamp_at())],
    )
    metrics = values(
        model_quality.compare_model_versions(spark, data),
        "model_version",
        "flagged",
        "auc",
        "recall",
    )
    assert metrics == [(0, 0.5, 0), (3, 0.5, 1)]
    flag_changes = values(
        scoring.rescore_inference_log(spark, data), "inference_id", "flag_change"
    )
    assert flag_changes == ["same", "raised", "unscored"]


def test_alert_funnel_and_delivery_batches(spark, tmp_path):
    bodies = ["{", "{}", *['{"fraud_probability": 0.7}'] * 10]
    records = [
        (f"m{n:02}", timestamp_at(seconds=5 * (n == 11)), body)
        for n, body in enumerate(bodies)
    ]
    responses = [
        ("m02", 200),
        ("m03", 500),
        ("m04", 500),
        ("m04", None),
        ("m04", 429),
        ("m04", 200),
    ]
    attempts = [
        (n, message_id, timestamp_at(seconds=10 + n), status)
        for n, (message_id, status) in enumerate(responses)
    ]
    input_batches = [(1, timestamp_at(), records), (2, timestamp_at(), records[:3])]
    data = write_tables(
        tmp_path, alert_batches=input_batches, delivery_attempts=attempts
    )
    (funnel_row,) = alerting.alert_funnel(spark, data).collect()
    assert funnel_row == (date(2025, 5, 1), 12, 1, 1, 1, 1, 1, 7, 10.0)
    batches_df = alerting.batch_alerts(spark, data)
    assert sorted(
        row["count"]
        for row in batches_df.groupBy("window_start", "batch_no").count().collect()
    ) == [1, 1, 10]


def test_snapshot_includes_as_of_time_and_excludes_window_start(spark, tmp_path):
    timestamps = [
        timestamp_at(microseconds=1),
        timestamp_at(),
        timestamp_at(hours=-24),
        timestamp_at(days=-7),
        timestamp_at(days=-30),
    ]
    data = write_tables(
        tmp_path,
        transactions=[
            (n, timestamp_at(), "c", ts, 2.0**n) for n, ts in enumerate(timestamps)
        ],
    )
    snapshot_df = activity.customer_activity_snapshot(spark, data, as_of=timestamp_at())
    assert values(
        snapshot_df, "customer_id", "tx_sum_24h", "tx_sum_7d", "tx_sum_30d"
    ) == [(2, 6, 14)]


def test_ongoing_incident_is_extended_without_duplicate_notifications(spark, tmp_path):
    """Simulate three weeks with all men flagged, no women flagged, and scores far above the baseline."""
    biased_rows = [
        {
            "captured_at": timestamp_at(days=MONDAY_OFFSET_DAYS + day),
            "gender": gender,
            "fraud_flag": gender == "male",
        }
        for day in range(21)
        for gender in ("male", "female") * 5
        if day != 3
    ]
    baseline_row = {
        "captured_at": timestamp_at(days=MONDAY_OFFSET_DAYS - 1),
        "gender": "male",
        "fraud_probability": 0.1,
    }
    data = write_tables(
        tmp_path / "data",
        inference_log=captures(
            baseline_row, *(row | {"fraud_probability": 0.9} for row in biased_rows)
        ),
        training_export=[
            {"example_id": 0, "gender": "male"},
            {"example_id": 1, "gender": "female"},
        ],
        ground_truth=[(1, 0, timestamp_at(days=9))],
        model_nodes=[("v4", 0, 0, "leaf", "", 0.0, [], False, -1, -1, 0.0)],
    )
    start, cutoff, end = (
        timestamp_at(days=MONDAY_OFFSET_DAYS + days) for days in (0, 7, 21)
    )
    for window in ({"start": start, "end": cutoff}, {"start": cutoff}):
        incidents_df = incidents.model_monitoring_incidents(
            spark, data, out=str(tmp_path), validation_end=start, **window
        )

    assert values(
        incidents_df, "monitor subject started_at", *incidents_df.columns
    ) == [
        ("bias_monitor", "gender/female", start, end, 3, True),
        ("bias_monitor", "gender/male", start, end, 3, True),
        (
            "flag_rate_monitor",
            "",
            start,
            timestamp_at(days=MONDAY_OFFSET_DAYS + 3),
            3,
            None,
        ),
        (
            "flag_rate_monitor",
            "",
            timestamp_at(days=MONDAY_OFFSET_DAYS + 4),
            end,
            17,
            None,
        ),
        (
            "rolling_score_mean",
            "",
            timestamp_at(days=MONDAY_OFFSET_DAYS + 14),
            end,
            7,
            None,
        ),
        ("score_calibration", "unknown/9", start, cutoff, 1, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/model_notifications/*").count() == 6
    assert (
        not read_result(spark, f"{tmp_path}/model_alarms")
        .filter("monitor = 'bias_bootstrap_interval'")
        .isEmpty()
    )
