"""Tests for how failed alerts are batched for retry. The messages are synthetic."""

from fraudlens.streaming import consumer
from tests.support import timestamp_at, land

MESSAGE_SCHEMA = "message_id string, sent_at timestamp, body string"


def test_messages_that_failed_together_are_retried_together(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(consumer, "ALERT_BATCH_BYTES", 1)
    for batch_prefix in "ab":
        rows = [
            (f"{batch_prefix}{n}", timestamp_at(), '{"fraud_probability": 0.9}')
            for n in range(12)
        ]
        queue_path = land(spark, tmp_path / "queue", MESSAGE_SCHEMA, rows)
    job = consumer.AlertConsumer(
        str(tmp_path), lambda alert: 500, retry_seconds=0, max_receives=2, senders=4
    )
    job.drain(
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(queue_path),
        ["sent_at"],
    )

    retry_batch_sizes = [
        spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("receives/receive-2/batch-*")
    ]
    assert retry_batch_sizes == [12, 12]
    assert [row[2:] for row in job.statuses(spark).collect()] == [("dead", 2, 2)] * 24
    assert job.dead_letters.read(spark).count() == 24
