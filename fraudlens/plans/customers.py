"""Batch jobs on customer demographics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlens.functions.clock import to_timestamp_literal
from fraudlens.operators import demographics
from fraudlens.schemas import DEMOGRAPHICS, REQUEST_FIELDS
from fraudlens.sources.tables import read_deduplicated, read_table


def coerce_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric demographic fields from strings, distinguishing parse errors from missing values."""
    typed = demographics.coerce_numeric_fields(
        read_deduplicated(spark, data_dir, "demographic_changes")
    )
    return typed.selectExpr("change_seq", "customer_id", *DEMOGRAPHICS, "errors")


def latest_demographics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = datetime(2025, 5, 24)
) -> DataFrame:
    """Return each customer's latest change log record at or before ``as_of``."""
    changes = read_table(spark, data_dir, "demographic_changes")
    return demographics.snapshot(
        changes.filter(f"change_ts <= {to_timestamp_literal(as_of)}")
    )


def enrich_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to each customer's latest demographics, keeping unmatched transactions."""
    customers = demographics.snapshot(
        read_table(spark, data_dir, "demographic_changes")
    )
    enriched = demographics.enrich_current(
        read_table(spark, data_dir, "transactions"), customers
    )
    return enriched.selectExpr("event_id", "change_seq", *REQUEST_FIELDS)


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to demographics as of event time, so backfills do not leak future data."""
    transactions, changes = (
        read_table(spark, data_dir, name)
        for name in ("transactions", "demographic_changes")
    )
    return demographics.enrich_as_of(transactions, changes).selectExpr(
        "event_id", "change_seq", *REQUEST_FIELDS
    )
