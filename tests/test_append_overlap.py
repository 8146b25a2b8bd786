"""Tests for appending to a table with existing records, using synthetic data."""

import pytest

from fraudlens.sources.timed_table import TimePartitionedTable
from tests.support import shuffles


@pytest.mark.parametrize("overlap", [0, 3])
def test_append_to_existing_table_shuffles_batch_only_for_write(
    spark, tmp_path, setting, overlap
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    table = TimePartitionedTable(
        f"{tmp_path}/log", "id bigint, time timestamp", "id", "time"
    )
    table.append(spark.range(500).selectExpr("id", "timestamp_seconds(id) AS time"))
    with shuffles(spark) as record_counts:
        table.append(
            spark.range(500 - overlap, 1000).selectExpr(
                "id", "timestamp_seconds(id) AS time"
            )
        )
    assert [count for count in record_counts if count >= 500] == [500]
    assert sorted(row.id for row in table.read(spark).collect()) == list(range(1000))
