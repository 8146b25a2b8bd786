"""Tests for streaming jobs across micro-batches, restarts and crashes. All events, messages and lines are synthetic."""

import json
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from fraudlens.plans import activity, services, streams, streams_sql
from fraudlens.sources.backlog import Backlog
from fraudlens.sources.tables import read_stream
from fraudlens.sources.timed_table import TimePartitionedTable, alert_queue
from fraudlens.streaming.consumer import AlertConsumer
from fraudlens.streaming.ingest import IngestJob
from fraudlens.streaming.live_tables import (
    CUSTOMERS,
    ENDPOINT_METRICS,
    PREDICTION_METRICS,
)
from fraudlens.streaming.runtime import start
from fraudlens.streaming.scoring import LiveScoringJob
from tests.awkward import make_edge_case_changes, make_edge_case_transactions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    await_queries,
    make_df,
    land,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def few_state_stores(setting):
    setting("spark.sql.shuffle.partitions", 2)


def filter_by_arrival_day(rows, start_day, end_day):
    return [
        row
        for row in rows
        if timestamp_at(days=start_day)
        <= row["arrived_at"]
        < timestamp_at(days=end_day)
    ]


def test_live_scoring_resumes_from_replay_and_recovers_from_crash(
    spark, tiny, tmp_path, small_blocks, monkeypatch
):
    transactions = make_edge_case_transactions(300)
    changes = make_edge_case_changes(40)
    nodes = read_table_rows(tiny, "model_nodes")
    full_data_dir = write_tables(
        tmp_path / "whole",
        transactions=transactions,
        demographic_changes=changes,
        model_nodes=nodes,
    )
    replay_tables = {
        "transactions": filter_by_arrival_day(transactions, 0, 35),
        "demographic_changes": filter_by_arrival_day(changes, 0, 35),
    }
    job = LiveScoringJob(str(tmp_path / "job"))
    models_path = f"{full_data_dir}/model_nodes.parquet"
    streams.replay_history(
        spark,
        write_tables(tmp_path / "early", **replay_tables),
        out=job.path,
        models=models_path,
        emit_from=timestamp_at(days=30),
        batches=2,
    )

    # The live sources overlap the replayed data to simulate redelivery.
    source_dirs = {
        "transactions": land(
            spark,
            tmp_path / "transactions",
            "transactions",
            filter_by_arrival_day(transactions, 25, 99),
        ),
        "changes": land(
            spark,
            tmp_path / "changes",
            "demographic_changes",
            filter_by_arrival_day(changes, 25, 99),
        ),
    }

    def resume_scoring():
        await_queries(
            services.live_scoring(
                spark,
                **source_dirs,
                models=models_path,
                model_version="v4",
                threshold=0.2,
                out=job.path,
                interval="",
            )
        )

    original_append = TimePartitionedTable.append

    def crash_on_quarantine_write(table, *args):
        if table == job.quarantine:
            raise OSError("disk gone")
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk gone"
    ):
        patch.setattr(TimePartitionedTable, "append", crash_on_quarantine_write)
        resume_scoring()
    resume_scoring()

    arrival_by_event_id = {
        row["event_id"]: row["arrived_at"]
        for row in filter_by_arrival_day(transactions, 30, 99)
    }
    expected = [
        row
        for row in run_sql(full_data_dir, streams_sql.LIVE_SCORES).to_pylist()
        if row["event_id"] in arrival_by_event_id
    ]
    for row in expected:
        row["fraud_flag"] = row["fraud_probability"] >= (
            0.5 if arrival_by_event_id[row["event_id"]] < timestamp_at(days=35) else 0.2
        )
    assert_same_rows(collect_rows(job.scored_records(spark)), expected)
    flagged_ids = [str(row["event_id"]) for row in expected if row["fraud_flag"]]
    assert flagged_ids and Counter(
        row.message_id for row in job.queue.read(spark).collect()
    ) == Counter(flagged_ids)
    quarantined_ids = [row.event_id for row in job.quarantine.read(spark).collect()]
    assert Counter(quarantined_ids + [row["event_id"] for row in expected]) == Counter(
        list(arrival_by_event_id)
    )


def test_restart_does_not_bootstrap_state_again(spark, tmp_path, small_blocks):
    transactions = make_edge_case_transactions(200)
    history = [
        (n, customer_id, timestamp_at(days=-n).replace(tzinfo=None), 1.5)
        for n, customer_id in enumerate(["hot", "a", "hot", None] * 9)
    ]
    for name, day_range in {"early": (0, 2), "late": (2, 99)}.items():
        data_dir = write_tables(
            tmp_path / name,
            transactions=filter_by_arrival_day(transactions, *day_range),
            user_activity=history,
        )
        activity.activity_bootstrap(spark, data_dir, out=str(tmp_path / "job"))
        result_df = streams.stream_bootstrapped_activity(
            spark, data_dir, out=str(tmp_path / "job"), batches=1
        )
    full_data_dir = write_tables(
        tmp_path / "whole", transactions=transactions, user_activity=history
    )
    assert_matches_sql(result_df, full_data_dir, streams_sql.ACTIVITY_WITH_HISTORY)


@pytest.mark.parametrize(
    ("live", "sql"),
    [
        (CUSTOMERS, streams_sql.CURRENT_CUSTOMERS),
        (ENDPOINT_METRICS, streams_sql.CALLS_BY_MINUTE),
        (PREDICTION_METRICS, streams_sql.HOURLY_PREDICTIONS),
    ],
    ids=["customers", "calls", "predictions"],
)
def test_live_tables_handle_late_and_duplicate_rows_across_restarts(
    spark, tiny, tmp_path, live, sql
):
    rows = read_table_rows(tiny, live.source)
    for batch in (rows[::2], rows[::-1], rows[:1]):
        source_dir = land(spark, tmp_path / "source", live.source, batch)
        await_queries(
            services.live_table(
                spark, name=live.name, source=source_dir, out=str(tmp_path), interval=""
            )
        )
    assert_matches_sql(live.table(spark, str(tmp_path)).read(spark), tiny, sql)


def test_label_join_matches_when_label_stream_is_far_ahead(spark, tmp_path, setting):
    # This time zone has a DST transition on the second day of the test data.
    setting("spark.sql.session.timeZone", "America/New_York")
    start_hour = -54 * 24
    delay_hours = [-1, 0, 48, 48, 48.001, 900]
    source_dirs = {
        "verdicts": land(
            spark,
            tmp_path / "verdicts",
            "ground_truth",
            [(1, 1, timestamp_at(hours=start_hour + delay)) for delay in delay_hours],
        ),
        "captures": str(tmp_path / "captures"),
    }
    for captures in ([], [(1, timestamp_at(hours=start_hour))] * 2):
        land(spark, source_dirs["captures"], "inference_log", captures)
        await_queries(
            services.live_label_join(
                spark, **source_dirs, out=str(tmp_path), interval=""
            )
        )
    matches = spark.read.parquet(f"{tmp_path}/label_matches").collect()
    assert sorted(row.delay_seconds for row in matches) == [0, 48 * 3600]


def test_ingest_quarantines_malformed_lines_and_resumes(spark, tmp_path):
    def make_line(event_id, **fields):
        return json.dumps(
            {
                "event_id": event_id,
                "arrived_at": timestamp_at().timestamp() + 0.000001,
                **fields,
            }
        )

    malformed_lines = [
        make_line(2)[:-1],
        make_line(3) + make_line(4),
        make_line(None),
        make_line(5, transaction_value="much"),
        "",
        "[]",
    ]
    (tmp_path / "lines").mkdir()
    duplicate_line = make_line(1, customer_id="é\n")
    for name, lines in {
        "first": [duplicate_line, *malformed_lines],
        "second": [duplicate_line, make_line(6)],
    }.items():
        (tmp_path / "lines" / name).write_text("\n".join(lines))
        await_queries(
            services.live_ingest(
                spark, lines=str(tmp_path / "lines"), out=str(tmp_path), interval=""
            )
        )

    job = IngestJob(str(tmp_path))
    events = collect_rows(
        job.events.read(spark)
        .select("event_id", "arrived_at", "customer_id")
        .orderBy("event_id")
    )
    assert [tuple(row.values()) for row in events] == [
        (1, timestamp_at(microseconds=1), "é\n"),
        (6, timestamp_at(microseconds=1), None),
    ]
    assert Counter(row.line for row in job.broken_lines(spark).collect()) == Counter(
        malformed_lines
    )


MESSAGE_SCHEMA = "message_id string, sent_at timestamp, body string"
URGENT_BODY = '{"fraud_probability": 0.9}'


def make_recording_sender(posts_dir):
    """Return a sender that writes a file per post. ``doomed`` always raises; ``flaky`` succeeds only on attempt 2."""
    posts_dir.mkdir()

    def send_alert(alert):
        name = alert["message_id"].partition("-")[0]
        (posts_dir / f"{name} {time.time()}").touch()
        if name == "doomed":
            raise ConnectionError("no route")
        return 200 if name != "flaky" or alert["receive_no"] == 2 else 503

    return send_alert


def read_post_times(posts_dir, name):
    return sorted(float(path.name.split()[1]) for path in posts_dir.glob(f"{name} *"))


def test_restart_preserves_pending_retries_without_duplicate_posts(
    spark, tmp_path, monkeypatch
):
    bodies = {
        "fine": URGENT_BODY,
        "flaky": URGENT_BODY,
        "doomed": URGENT_BODY,
        None: URGENT_BODY,
        "calm": "{}",
        "garbled": "{",
    }
    rows = [
        ("calm", timestamp_at(seconds=1), URGENT_BODY),
        *((name, timestamp_at(), body) for name, body in bodies.items()),
    ]
    messages_df = spark.readStream.schema(MESSAGE_SCHEMA).parquet(
        land(spark, tmp_path / "queue", MESSAGE_SCHEMA, rows)
    )
    consumer = AlertConsumer(
        str(tmp_path),
        make_recording_sender(tmp_path / "posts"),
        retry_seconds=0,
        senders=2,
    )
    original_receive = AlertConsumer._receive

    def crash_before_commit(*args):
        original_receive(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AlertConsumer, "_receive", crash_before_commit)
        consumer.drain(messages_df, ["sent_at"])
    assert consumer.statuses(spark).filter("status = 'retry'").count() == 3
    land(spark, tmp_path / "queue", MESSAGE_SCHEMA, rows)
    consumer.drain(messages_df, ["sent_at"])

    statuses = {
        row.message_id.partition("-")[0]: row[2:]
        for row in consumer.statuses(spark).collect()
    }
    assert statuses == {
        "fine": ("delivered", 1, 1),
        "flaky": ("delivered", 2, 2),
        "doomed": ("dead", 3, 3),
        "unknown": ("delivered", 1, 1),
        "calm": ("suppressed", 1, 0),
        "garbled": ("dead", 3, 0),
    }
    assert all(
        len(read_post_times(tmp_path / "posts", name)) == post_count
        for name, (*_, post_count) in statuses.items()
    )
    dead_letters = (
        consumer.dead_letters.read(spark)
        .select("message_id", "body", "error")
        .collect()
    )
    assert sorted(dead_letters) == [
        ("doomed", URGENT_BODY, "ConnectionError('no route')"),
        ("garbled", "{", None),
    ]


def test_running_consumer_respects_retry_delay(spark, tmp_path):
    queue = alert_queue(str(tmp_path / "queue"))
    posts_dir = tmp_path / "posts"
    queries = services.live_alerts(
        spark,
        queue=queue.path,
        out=str(tmp_path),
        sender=make_recording_sender(posts_dir),
        retry_seconds=8,
        interval="1 second",
    )
    try:
        queue.append(
            make_df(spark, queue.schema, [("flaky", timestamp_at(), URGENT_BODY)])
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    first_post_time, retry_time = read_post_times(posts_dir, "flaky")
    assert retry_time - first_post_time >= 8


def test_backlog_write_is_idempotent_and_rejects_changed_data(spark, tmp_path):
    calls_df = make_df(
        spark,
        "endpoint_calls",
        [(call_id, timestamp_at(seconds=-call_id)) for call_id in range(30)],
    )
    for _ in range(2):
        backlog = Backlog(spark, str(tmp_path / "backlog")).land(
            {"endpoint_calls": calls_df}, "calls"
        )
    with pytest.raises(ValueError, match="has changed"):
        backlog.land({"endpoint_calls": calls_df.limit(3)}, "calls")

    batches = []
    writer = backlog.stream("endpoint_calls").writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    start(spark, writer, str(tmp_path / "checkpoint"), None).awaitTermination()
    assert len(batches) == 3
    assert [
        row.call_id for batch in batches for row in sorted(batch, reverse=True)
    ] == list(range(29, -1, -1))


def test_streams_preserve_session_config(spark, tmp_path):
    original_conf = dict(spark.conf.getAll)
    changes_df = read_stream(
        spark,
        land(spark, tmp_path / "changes", "demographic_changes", []),
        "demographic_changes",
    )
    CUSTOMERS.start(changes_df, str(tmp_path), None).awaitTermination()
    assert dict(spark.conf.getAll) == original_conf
