"""Inference log maintenance jobs: archiving, range scans, response validation, audit logging and retention."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import run_concurrently, extend, union_by_name, aggregate_by
from fraudlens.functions.clock import to_timestamp_literal, utc_date
from fraudlens.operators.alerts import deduplicate_records, explode_batches
from fraudlens.operators.capture import RETENTION_PERIODS
from fraudlens.operators.delivery import delivery_status
from fraudlens.operators.scoring import audit_lines
from fraudlens.operators.validation import IS_INVALID, RESPONSE_ERRORS
from fraudlens.session import resolve_output_dir
from fraudlens.sources.reports import replace_table, overwrite_text
from fraudlens.sources.tables import read_deduplicated, read_table, table_path
from fraudlens.sources.timed_table import (
    HOUR_PARTITION_COLUMNS,
    TimePartitionedTable,
    get_inference_archive,
)


def archive_inference_log(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Append new records to the hourly partitions of the ``inference_log`` archive and return per-partition stats."""
    return aggregate_by(
        _write_archive(spark, data_dir, out).read(spark),
        HOUR_PARTITION_COLUMNS,
        captures="count(*)",
        flagged="count_if(fraud_flag)",
        first_id="min(inference_id)",
        last_id="max(inference_id)",
    )


def scan_inference_log(
    spark: SparkSession,
    data_dir: str,
    *,
    archive: str | None = None,
    start: datetime = datetime(2025, 3, 10, 6, 30),
    end: datetime = datetime(2025, 4, 2, 18, 15),
) -> DataFrame:
    """Read a time range from an hourly ``archive`` with partition pruning. If none is given, one is created first."""
    table = (
        get_inference_archive(archive)
        if archive
        else _write_archive(spark, data_dir, None)
    )
    return table.read(spark, start, end).drop(*HOUR_PARTITION_COLUMNS)


def validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged responses that violate the response schema, with their invalid fields."""
    validated_df = extend(
        read_table(spark, data_dir, "inference_log"), errors=RESPONSE_ERRORS
    )
    return (
        validated_df.filter(IS_INVALID)
        .selectExpr("inference_id", "captured_at", "errors")
        .distinct()
    )


def score_audit_lines(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write one human-readable line per logged score to text files in ``audit_lines``."""
    lines_df = audit_lines(
        read_deduplicated(spark, data_dir, "inference_log")
    ).selectExpr("inference_id", "line")
    overwrite_text(lines_df, f"{resolve_output_dir(spark, out)}/audit_lines")
    return lines_df


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    as_of: datetime = datetime(2025, 6, 1, 12, 30),
) -> DataFrame:
    """Count each store's live and expired records by day.

    Writes each store's live records under ``live`` and lists the inference log's fully expired hourly partitions in
    ``expired_log_folders``. Deletion is left to the storage lifecycle rules.
    """
    out = resolve_output_dir(spark, out)
    messages_df = explode_batches(read_table(spark, data_dir, "alert_batches")).filter(
        "sent_at IS NOT NULL"
    )
    statuses_df = delivery_status(
        read_deduplicated(spark, data_dir, "delivery_attempts")
    )
    derived_dfs = {
        "alert_queue": deduplicate_records(
            messages_df, ["sent_at", "batch_id", "record_no"]
        ),
        "dead_letters": statuses_df.filter("status = 'dead'"),
    }
    time_cols = {
        "inference_log": "captured_at",
        "transactions": "arrived_at",
        "demographic_changes": "arrived_at",
        "alert_queue": "sent_at",
        "dead_letters": "last_attempt_at",
    }

    def read_store(store: str, condition: str) -> DataFrame:
        return (
            derived_dfs[store].filter(condition)
            if store in derived_dfs
            else read_deduplicated(spark, data_dir, store, condition)
        )

    log_df = read_table(spark, data_dir, "inference_log")
    archive = get_inference_archive(table_path(data_dir, "inference_log"))
    expired_partitions_df = archive.expired_folders(
        log_df, as_of - RETENTION_PERIODS["inference_log"]
    )
    outputs = {"expired_log_folders": expired_partitions_df}
    expiry_dfs = []
    for store, time_col in time_cols.items():
        exists_as_of, is_expired = (
            f"{time_col} <= {to_timestamp_literal(cutoff)}"
            for cutoff in (as_of, as_of - RETENTION_PERIODS[store])
        )
        outputs[f"live/{store}"] = read_store(
            store, f"{exists_as_of} AND NOT {is_expired}"
        )
        expiry_exprs = (
            f"'{store}' AS store",
            f"{utc_date(time_col)} AS record_date",
            f"{is_expired} AS expired",
        )
        expiry_dfs.append(read_store(store, exists_as_of).selectExpr(*expiry_exprs))
    run_concurrently(
        spark,
        *(partial(replace_table, df, f"{out}/{name}") for name, df in outputs.items()),
    )
    return aggregate_by(
        union_by_name(*expiry_dfs),
        ["store", "record_date"],
        live="count_if(NOT expired)",
        expired="count_if(expired)",
    )


def _write_archive(
    spark: SparkSession, data_dir: str, out: str | None
) -> TimePartitionedTable:
    archive = get_inference_archive(
        table_path(resolve_output_dir(spark, out), "inference_log")
    )
    archive.append(read_deduplicated(spark, data_dir, "inference_log"))
    return archive
