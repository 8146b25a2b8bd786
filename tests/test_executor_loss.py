"""Tests that results are unchanged after a simulated executor loss drops cached blocks and shuffle outputs."""

from contextlib import contextmanager

import pytest

from fraudlens import frames
from fraudlens.plans import drift, drift_sql, scoring, scoring_sql, streams, streams_sql
from fraudlens.streaming import customers
from tests.support import assert_matches_sql, simulate_executor_loss


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (scoring.alert_candidates, scoring_sql.ALERTING_TRANSACTIONS),
        (drift.feature_ks, drift_sql.WEEKLY_KS_DISTANCES),
    ],
    ids=["alerts", "distances"],
)
def test_batch_results_are_recomputed_after_executor_loss(
    spark, tiny, small_blocks, job, sql
):
    result = job(spark, tiny)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_matches_sql(result, tiny, sql)


def test_stateful_micro_batch_is_recomputed_without_double_counting(
    spark, tiny, setting, monkeypatch
):
    @contextmanager
    def cache_with_executor_loss(batch_df):
        with frames.cached(batch_df):
            batch_df.count()
            simulate_executor_loss(spark)
            yield batch_df

    setting("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(customers, "cached", cache_with_executor_loss)
    assert_matches_sql(
        streams.stream_rolling_activity(spark, tiny),
        tiny,
        streams_sql.ACTIVITY_ON_ARRIVAL,
    )
