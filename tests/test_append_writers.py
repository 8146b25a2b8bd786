"""Tests for partitioning a large append across write tasks, using synthetic data."""

import pyarrow.parquet as pq

from fraudlens.sources import timed_table
from fraudlens.sources.timed_table import RecordBounds, TimePartitionedTable


def test_rows_per_writer_stay_bounded_with_skewed_timestamps(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(timed_table, "ROWS_PER_WRITER", 500)
    time_expr = "timestamp_seconds(CASE WHEN id < 3000 THEN 0 WHEN id < 3990 THEN id * 10 END) AS time"
    df = spark.range(4000).selectExpr("id", time_expr)
    TimePartitionedTable(
        str(tmp_path), "id bigint, time timestamp", "id", "time"
    ).write(df, RecordBounds.of(df, "time"))

    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sorted(row_id for ids in ids_per_file for row_id in ids) == list(range(4000))
    assert max(map(len, ids_per_file)) < 600 and len(ids_per_file) <= 13
