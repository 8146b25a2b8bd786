"""Tests for alert triage, rendering and delivery. All message bodies, including malformed ones, are synthetic."""

import json
import time

from fraudlens.operators import alerts, delivery
from fraudlens.plans import alerting
from fraudlens.sources.reports import read_result
from tests.support import timestamp_at, make_df, collect_rows, write_tables


def make_messages_df(spark, bodies):
    return make_df(spark, "body string", [(body,) for body in bodies])


def test_triage_assigns_expected_outcomes(spark):
    cases = {
        '{"fraud_probability": 0.7}': "alert",
        '{"fraud_probability": 1, "transaction_value": null, "fraud_flag": false}': "alert",
        '{"fraud_probability": 0.1, "fraud_probability": 9e-1}': "alert",
        '{"fraud_probability": 0.6999999999999999}': "suppressed",
        '{"fraud_probability": 0.2, "transaction_value": "12"}': "suppressed",
        '{"Fraud_Probability": 0.9, "inner": {"fraud_probability": 0.9}}': "suppressed",
        "{}": "suppressed",
        '{"fraud_probability": null}': "failed",
        '{"fraud_probability": 0.9, "fraud_probability": null}': "failed",
        '{"fraud_probability": "0.9"}': "failed",
        '{"fraud_probability": true}': "failed",
        '{"fraud_probability": 0.9, "transaction_value": "12"}': "failed",
        **dict.fromkeys(
            ["not json", "[]", "", None, '{"fraud_probability": 0.9} and more'],
            "failed",
        ),
    }
    assert (
        dict(
            alerts.triage_messages(make_messages_df(spark, cases))
            .select("body", "outcome")
            .collect()
        )
        == cases
    )


def test_renders_alert_payload(spark):
    location = ' The "Old" Zan\\Gate\n霧'
    body = {
        "model_version": "",
        "location": location,
        "gender": None,
        "age": 0,
        "transaction_value": 1410.125,
        "fraud_probability": 0.8125,
    }
    (alert,) = collect_rows(
        alerts.render(
            alerts.triage_messages(make_messages_df(spark, [json.dumps(body)]))
        )
    )
    display_values = {
        "Fraud Probability": "81.2%",
        "Transaction Value": "$1410.12",
        "Age": "0",
        "Location": location,
        "Model Version": "",
    }
    fields = [
        {"title": title, "value": value, "short": True}
        for title, value in display_values.items()
    ]
    assert json.loads(alert["document"]) == {
        "text": ":rotating_light: *Fraud Alert* \N{EM DASH} 81.2% probability",
        "attachments": [{"color": "danger", "fields": fields}],
    }
    assert [field["field_no"] for field in alert["fields"]] == [1, 2, 4, 6, 10]


def test_failed_post_does_not_fail_other_records(spark, tmp_path):
    def fake_sender(alert):
        return {"sent": 200, "refused": 429, "unanswered": None}[alert["message_id"]]

    alert_records = [
        {"message_id": message_id, "body": '{"fraud_probability": 0.6}'}
        for message_id in ("raises", "sent", "refused", "unanswered")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        alert_batches=[
            (
                1,
                timestamp_at(),
                [*alert_records, None, {"message_id": "calm", "body": "{}"}],
            ),
            (2, timestamp_at(), None),
        ],
    )
    handled_df = alerting.handle_alert_batches(
        spark, data_dir, out=str(tmp_path), alert_threshold=0.6, sender=fake_sender
    )

    outcomes = [row.outcome for row in handled_df.orderBy("record_no").collect()]
    assert outcomes == ["failed", "alert", "failed", "failed", "failed", "suppressed"]
    batch_failures = read_result(spark, f"{tmp_path}/batch_failures").collect()
    assert sorted(batch_failures) == [
        (1, 6, 4, ["raises", "refused", "unanswered", "unknown"]),
        (2, 0, 0, []),
    ]
    assert read_result(spark, f"{tmp_path}/posted").select("message_id").collect() == [
        ("sent",)
    ]


def test_concurrent_posts_do_not_exceed_sender_count(spark, tmp_path):
    def fake_sender(alert):
        start = time.time()
        time.sleep(0.1)
        (tmp_path / f"{start} {time.time()} {alert['id']}").touch()

    delivery.post_alerts(
        spark.range(40, numPartitions=8), fake_sender, senders=3
    ).collect()
    intervals = [
        tuple(map(float, path.name.split()[:2])) for path in tmp_path.iterdir()
    ]
    assert len(intervals) == 40
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 3
    )


def test_counts_attempts_until_first_success_or_third_failure(spark):
    status_codes = {
        "second": [500, 200, 500],
        "too late": [None, 204, 429, 200],
        "waiting": [503],
    }
    rows = [
        (hash((message_id, n)), message_id, timestamp_at(minutes=n), status)
        for message_id in status_codes
        for n, status in enumerate(status_codes[message_id])
    ]
    statuses = collect_rows(
        delivery.delivery_status(make_df(spark, "delivery_attempts", rows)).orderBy(
            "message_id"
        )
    )
    assert [tuple(row.values()) for row in statuses] == [
        ("second", "delivered", 2, timestamp_at(minutes=1), None),
        ("too late", "dead", 3, timestamp_at(minutes=2), None),
        ("waiting", "retry", 1, timestamp_at(), timestamp_at(seconds=30)),
    ]


def test_dead_letter_is_retained_for_fourteen_days(spark, tmp_path):
    attempts = [(n, "m", timestamp_at(seconds=30 * n), 500) for n in range(3)] + [
        (9, "other", timestamp_at(days=15), 200)
    ]
    queue_depth_df = alerting.dead_letter_alarm(
        spark, write_tables(tmp_path, delivery_attempts=attempts)
    )
    (alarm,) = collect_rows(
        queue_depth_df.filter("alarm").selectExpr(
            "min(minute_start) AS first", "count(*) AS minutes"
        )
    )
    assert alarm == {"first": timestamp_at(minutes=1), "minutes": 14 * 24 * 60}
