"""Tests for splitting a replayed table into files, using synthetic data."""

from fraudlens.sources.backlog import Backlog


def test_large_batches_are_split_into_multiple_files_and_replayed_in_order(
    spark, tmp_path
):
    df = spark.range(200_000).selectExpr(
        "-id AS event_id", "timestamp_seconds(id) AS arrived_at"
    )
    backlog = Backlog(spark, f"{tmp_path}/backlog", 2).land({"transactions": df}, "all")
    batch_stats = []
    assert len(list(tmp_path.glob("backlog/*/*.parquet"))) == 2 * min(
        2, spark.sparkContext.defaultParallelism
    )

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.selectExpr(
                "min(arrived_at) AS start", "max(arrived_at) AS end", "count(*) AS n"
            ).first()
        )

    writer = (
        backlog.stream("transactions")
        .writeStream.foreachBatch(record_batch_stats)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
    first, second = batch_stats
    assert first.end < second.start and first.n + second.n == 200_000
