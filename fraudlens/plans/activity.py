"""Batch jobs that aggregate customer activity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import union_by_name
from fraudlens.functions.clock import HOUR
from fraudlens.operators import activity
from fraudlens.schemas import ACTIVITY_COLUMNS
from fraudlens.session import resolve_output_dir
from fraudlens.sources.reports import replace_table
from fraudlens.sources.tables import read_deduplicated, read_table


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, compute the customer's exact count, sum and average over the last 24h, 7d and 30d."""
    transactions_df = read_table(spark, data_dir, "transactions")
    return activity.with_trailing_activity(transactions_df).selectExpr(
        "event_id", "customer_id", *ACTIVITY_COLUMNS
    )


def bucketed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling activity at hourly granularity, for backfills that should match the streaming job's output."""
    transactions_df = read_table(spark, data_dir, "transactions")
    return activity.with_trailing_activity(transactions_df, HOUR).selectExpr(
        "event_id", "customer_id", *ACTIVITY_COLUMNS
    )


def customer_activity_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: datetime = datetime(2025, 5, 5, 12)
) -> DataFrame:
    """Compute each recently active customer's activity at ``as_of`` from historical and streamed transactions."""
    history_df = activity.history_as_transactions(
        read_table(spark, data_dir, "user_activity")
    )
    streamed_df = read_deduplicated(
        spark, data_dir, "transactions", activity.in_lookback_window(as_of)
    )
    return activity.activity_as_of(union_by_name(history_df, streamed_df), as_of)


def activity_bootstrap(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Aggregate historical activity into the hourly ``activity_buckets`` table that bootstraps the streaming job."""
    history_df = activity.history_as_transactions(
        read_table(spark, data_dir, "user_activity")
    )
    return replace_table(
        activity.hourly_buckets(history_df),
        f"{resolve_output_dir(spark, out)}/activity_buckets",
    )
