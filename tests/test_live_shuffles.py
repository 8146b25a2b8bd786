"""Test the number of shuffles per micro-batch in the streaming job, using synthetic data."""

from fraudlens.sources.tables import read_stream
from fraudlens.streaming.customers import CustomerStream
from tests.support import timestamp_at, land, shuffles


def test_deduplicates_and_enriches_events_in_one_shuffle(spark, tmp_path):
    events = [
        (n, timestamp_at(seconds=n), str(n % 5), timestamp_at(hours=n), 1.0)
        for n in range(1000)
    ]
    tables = {
        "transactions": events + events[:10],
        "demographic_changes": [(1, timestamp_at(), timestamp_at(), "4", "30")] * 2,
    }
    streams = [
        read_stream(spark, land(spark, tmp_path / name, name, rows), name)
        for name, rows in tables.items()
    ]
    enriched_rows = []
    with shuffles(spark) as shuffle_sizes:
        job = CustomerStream(*streams)
        job.start(
            lambda batch_df, _: enriched_rows.extend(batch_df.collect()),
            f"{tmp_path}/checkpoint",
            None,
        ).awaitTermination()

    last_event = max(enriched_rows, key=lambda row: row.event_id)
    assert (
        len(enriched_rows),
        last_event.age,
        last_event.tx_count_24h,
        last_event.tx_sum_30d,
    ) == (1000, "30", 5, 144.0)
    # Full event rows are shuffled once, and their IDs at most twice.
    assert 1 <= sum(size >= 1000 for size in shuffle_sizes) <= 3
