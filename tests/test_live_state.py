"""Test streaming state under varying input order and timing, using synthetic data."""

import math
import time

import pytest
from pyspark.errors import StreamingQueryException

from fraudlens.functions.clock import EPOCH
from fraudlens.plans import services, streams, streams_sql
from fraudlens.sources.timed_table import alert_queue
from fraudlens.streaming import customers, state
from fraudlens.streaming.change_feed import ChangeFeed
from fraudlens.streaming.consumer import AlertConsumer
from fraudlens.streaming.labels import LabelJoin
from fraudlens.streaming.scoring import LiveScoringJob
from tests.awkward import make_edge_case_changes, make_edge_case_transactions
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    await_queries,
    land,
    write_tables,
)


@pytest.fixture(autouse=True)
def small_batches(setting, monkeypatch):
    setting("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(state, "COMPACT_EVERY", 1)


@pytest.fixture
def folders(spark, tmp_path):
    tables = {"transactions": "transactions", "changes": "demographic_changes"}
    return {
        name: land(spark, tmp_path / name, table, []) for name, table in tables.items()
    } | {"out": str(tmp_path)}


def make_constant_predictor(*probabilities):
    return lambda features: [probabilities] * len(features)


def logged(spark, folders, *columns):
    return (
        LiveScoringJob(folders["out"])
        .log.read(spark)
        .orderBy("inference_id")
        .select(*columns)
        .collect()
    )


def test_state_with_overflowing_sum_survives_restart(spark, folders):
    for event_ids in (range(5), [0, 5]):
        land(
            spark,
            folders["transactions"],
            "transactions",
            [
                (n, timestamp_at(minutes=n), "c", timestamp_at(), 1e308)
                for n in event_ids
            ],
        )
        await_queries(
            services.live_scoring(
                spark, **folders, predictor=make_constant_predictor(0.1), interval=""
            )
        )
    counts, sums, means = zip(
        *logged(spark, folders, "tx_count_24h", "tx_sum_24h", "tx_avg_24h")
    )
    assert counts == (1, 2, 3, 4, 5, 6) and sums == (1e308, *[math.inf] * 5)
    assert means == pytest.approx([1e308] * 6)


def test_enrichment_ignores_changes_arriving_after_transaction(spark, folders):
    changes = [
        (n, timestamp_at(hours=hour), timestamp_at(hours=hour), "c", age)
        for n, (hour, age) in enumerate([(0, "30"), (2, "70")])
    ]
    land(spark, folders["changes"], "demographic_changes", changes)
    for hour in (1, 1.5, 2):
        land(
            spark,
            folders["transactions"],
            "transactions",
            [(int(hour * 10), timestamp_at(hours=hour), "c")],
        )
    (query,) = services.live_scoring(
        spark,
        **folders,
        predictor=make_constant_predictor(0.1),
        batch_bytes=1,
        interval="",
    )
    query.awaitTermination()
    assert logged(spark, folders, "age") == [("30",), ("30",), ("70",)]
    assert query.lastProgress.batchId == 3


def test_results_match_sql_when_state_is_compacted_and_shuffled(
    spark, tmp_path, small_blocks, monkeypatch
):
    monkeypatch.setattr(customers, "MAX_BROADCAST_CUSTOMERS", 0)
    data = write_tables(
        tmp_path,
        transactions=make_edge_case_transactions(300),
        demographic_changes=make_edge_case_changes(60),
    )
    assert_matches_sql(
        streams.stream_rolling_activity(spark, data),
        data,
        streams_sql.ACTIVITY_ON_ARRIVAL,
    )
    assert_matches_sql(
        streams.stream_enrich_demographics(spark, data),
        data,
        streams_sql.DEMOGRAPHICS_ON_ARRIVAL,
    )


def test_running_job_applies_model_deployments_and_rollbacks(spark, tmp_path, folders):
    tables = {"deployments": "model_deployments", "models": "model_nodes"}
    registry_paths = {
        name: land(spark, tmp_path / name, table, []) for name, table in tables.items()
    }
    leaf_node = ("trees", 0, 0, "leaf", "", 0.0, [], False, -1, -1, 0.0)
    steps = [
        {},
        {"deployments": [(1, timestamp_at(minutes=1), "mine", 0.8)]},
        {"deployments": [(2, timestamp_at(minutes=2), "trees", 0.5)]},
        {"models": [leaf_node]},
        {"deployments": [(3, timestamp_at(minutes=4), "mine", 0.75)]},
    ]
    predictor_kwargs = {
        "predictor": make_constant_predictor(0.25, 0.75),
        "model_version": "mine",
    }
    (query,) = services.live_scoring(
        spark,
        **folders,
        **registry_paths,
        **predictor_kwargs,
        interval="100 milliseconds",
    )
    try:
        for minute, step in enumerate(steps):
            for name, rows in step.items():
                land(spark, registry_paths[name], tables[name], rows)
            land(
                spark,
                folders["transactions"],
                "transactions",
                [(minute, timestamp_at(minutes=minute), "c", timestamp_at())],
            )
            query.processAllAvailable()
    finally:
        query.stop()

    assert logged(
        spark,
        folders,
        "status",
        "fraud_flag",
        "fraud_probability",
        "model_version",
        "tx_count_30d",
    ) == [
        (503, None, None, None, 1),
        (200, False, 0.75, "mine", 2),
        (503, None, None, "trees", 3),
        (200, True, 0.5, "trees", 4),
        (200, True, 0.75, "mine", 5),
    ]
    job = LiveScoringJob(folders["out"])
    assert sorted(row.errors for row in job.quarantine.read(spark).collect()) == [
        "no_deployment",
        "no_model",
    ]
    assert sorted(row.message_id for row in job.queue.read(spark).collect()) == [
        "3",
        "4",
    ]


def test_deployed_predictor_must_return_valid_probabilities(spark, tmp_path, folders):
    registry_paths = {
        "deployments": land(
            spark,
            tmp_path / "deployments",
            "model_deployments",
            [(1, timestamp_at(), "mine", 0.5)],
        ),
        "models": land(spark, tmp_path / "models", "model_nodes", []),
    }
    land(spark, folders["transactions"], "transactions", [(1, timestamp_at(), "c")])
    predictor_kwargs = {
        "predictor": make_constant_predictor(1.5),
        "model_version": "mine",
    }
    with pytest.raises(StreamingQueryException, match="outside 0 to 1"):
        await_queries(
            services.live_scoring(
                spark, **folders, **registry_paths, **predictor_kwargs, interval=""
            )
        )


def test_stalled_and_failing_alert_delivery_does_not_block_scoring(
    spark, tmp_path, folders
):
    called_marker = tmp_path / "called"
    release_marker = tmp_path / "released"

    def wait_for(marker):
        deadline = time.time() + 120
        while not marker.exists() and time.time() < deadline:
            time.sleep(0.05)

    def block_then_fail(_):
        called_marker.touch()
        wait_for(release_marker)
        raise ConnectionError("no route")

    def score_event(event_id):
        land(
            spark,
            folders["transactions"],
            "transactions",
            [(event_id, timestamp_at(), "c")],
        )
        await_queries(
            services.live_scoring(
                spark, **folders, predictor=make_constant_predictor(0.9), interval=""
            )
        )

    score_event(1)
    consumer = AlertConsumer(
        f"{tmp_path}/delivery", block_then_fail, max_receives=1, senders=1
    )
    (query,) = consumer.start(
        alert_queue(f"{tmp_path}/alert_queue").read_stream(spark),
        ["sent_at"],
        "1 second",
    )
    try:
        wait_for(called_marker)
        score_event(2)
        assert (
            len(logged(spark, folders, "status")) == 2
            and consumer.receives(spark).isEmpty()
        )
        release_marker.touch()
        query.processAllAvailable()
    finally:
        release_marker.touch()
        query.stop()
    assert [row.status for row in consumer.statuses(spark).collect()] == [
        "dead",
        "dead",
    ]


def test_label_join_matches_epoch_and_out_of_order_captures_once(spark, tmp_path):
    batches = [
        (
            [(1, EPOCH), (2, timestamp_at(hours=32))],
            [
                (1, 1, EPOCH.replace(hour=1)),
                (2, 0, timestamp_at(hours=40)),
                (3, 1, timestamp_at(hours=41)),
            ],
        ),
        (
            [(3, timestamp_at()), (2, timestamp_at(hours=32))],
            [(2, 0, timestamp_at(hours=40))],
        ),
    ]
    for captures, labels in batches:
        input_paths = {
            "captures": land(spark, tmp_path / "captures", "inference_log", captures),
            "verdicts": land(spark, tmp_path / "verdicts", "ground_truth", labels),
        }
        await_queries(
            services.live_label_join(
                spark, **input_paths, out=str(tmp_path), interval=""
            )
        )
        # Expired captures are never read again, so corrupting their files has no effect.
        for path in tmp_path.glob(
            "checkpoints/label_matches/scores/year=1970/*/*/*.parquet"
        ):
            path.write_text("spoilt")
    matches = (
        LabelJoin(str(tmp_path))
        .matches.read(spark)
        .select("inference_id", "delay_seconds")
        .collect()
    )
    assert sorted(matches) == [(1, 3600), (2, 8 * 3600), (3, 41 * 3600)]


def test_change_feed_resumes_and_upserts_full_rows(spark, tmp_path):
    def make_change(change_seq, hour, **attributes):
        return (
            change_seq,
            timestamp_at(hours=hour),
            timestamp_at(hours=change_seq),
            list(attributes.items()),
        )

    first_change = make_change(1, 1, customer_id="c", age="30", gender="male")
    later_changes = [
        first_change,
        make_change(2, 2, customer_id="c", Age="9", tenure_months="x"),
        make_change(3, 0, customer_id="c"),
    ]
    for batch in ([first_change], [*later_changes, make_change(4, 4)]):
        maps_path = land(spark, tmp_path / "maps", "demographic_maps", batch)
        await_queries(
            services.live_change_feed(
                spark, maps=maps_path, out=str(tmp_path), interval=""
            )
        )
    job = ChangeFeed(str(tmp_path))
    customers_df = job.customers.read(spark).select(
        "change_seq", "age", "gender", "tenure_months", "errors"
    )
    assert customers_df.collect() == [(2, None, None, None, "tenure_months")]
    assert [
        row.tenure_months for row in job.log.read(spark).orderBy("change_seq").collect()
    ] == [None, "x", None, None]
