"""Tests for micro-batches comparable in size to the streaming state, using synthetic data."""

from fraudlens.plans import streams, streams_sql
from fraudlens.streaming import customers
from tests.awkward import make_edge_case_changes, make_edge_case_transactions
from tests.support import assert_matches_sql, read_table_rows, write_tables


def test_bulk_batch_skips_state_filtering_and_matches_sql(
    spark, tiny, tmp_path, small_blocks, monkeypatch
):
    monkeypatch.setattr(customers, "BULK_ROWS", 1)
    monkeypatch.delattr(customers, "_narrowed")
    assert_matches_sql(
        streams.stream_bootstrapped_activity(spark, tiny),
        tiny,
        streams_sql.ACTIVITY_WITH_HISTORY,
    )

    tables = {
        "transactions": make_edge_case_transactions(300),
        "demographic_changes": make_edge_case_changes(60),
    }
    data_dir = write_tables(
        tmp_path, **tables, model_nodes=read_table_rows(tiny, "model_nodes")
    )
    assert_matches_sql(
        streams.stream_fraud_scoring(spark, data_dir, batches=2),
        data_dir,
        streams_sql.LIVE_SCORES,
    )
