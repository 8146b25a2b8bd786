"""Input readers shared across jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import extend
from fraudlens.functions.clock import TimeRange, in_time_range, utc_date, week_start
from fraudlens.models.ensemble import Model
from fraudlens.models.store import load_model
from fraudlens.operators.labels import LABEL_ORDER, get_latest_labels
from fraudlens.operators.predictions import HAS_SCORE, VERSION
from fraudlens.schemas import TABLE_SCHEMAS
from fraudlens.session import resolve_output_dir
from fraudlens.sources.baseline_store import BaselineStore
from fraudlens.sources.keyed_table import KeyedTable
from fraudlens.sources.tables import read_table, table_path
from fraudlens.sources.timed_table import get_inference_archive

LIVE_VERSION = "v4"
CANDIDATE_VERSION = "v5"
CODED_VERSION = "v7"
# Score and model quality baselines are computed from traffic logged before this time.
VALIDATION_END = datetime(2025, 1, 20)


def resolve_model(
    spark: SparkSession, data_dir: str, models_path: str | None, version: str
) -> Model:
    """Load a model version from the node table or model store at ``models_path``, defaulting to ``model_nodes``."""
    return load_model(
        spark, models_path or table_path(data_dir, "model_nodes"), version
    )


def resolve_baseline(
    spark: SparkSession, data_dir: str, baseline: str | None, *parts: str
) -> list[DataFrame]:
    """Read the requested parts from ``baseline``, or build them from the training export if no path is given."""
    if baseline:
        return [BaselineStore(baseline).read(spark, part) for part in parts]
    return BaselineStore(resolve_output_dir(spark)).write(
        read_table(spark, data_dir, "training_export"), *parts
    )


def logged(
    spark: SparkSession, data_dir: str, within: TimeRange = (None, None)
) -> DataFrame:
    """Read the inference log, including duplicates. For an hourly archive, prune partitions outside ``within``."""
    archive = get_inference_archive(table_path(data_dir, "inference_log"))
    if archive.has_folders(spark):
        return archive.read(spark, *within)
    return read_table(spark, data_dir, "inference_log").filter(
        in_time_range("captured_at", *within)
    )


def captures(
    spark: SparkSession,
    data_dir: str,
    where: str = "true",
    within: TimeRange = (None, None),
) -> DataFrame:
    """Read the deduplicated inference log and add UTC ``capture_date`` and ``week_start`` columns."""
    deduplicated = (
        logged(spark, data_dir, within).filter(where).dropDuplicates(["inference_id"])
    )
    return extend(
        deduplicated,
        capture_date=utc_date("captured_at"),
        week_start=week_start("captured_at"),
    )


def get_label_table(path: str) -> KeyedTable:
    """Return the target table for ground truth label upserts."""
    return KeyedTable(
        path, TABLE_SCHEMAS["ground_truth"], ("inference_id",), LABEL_ORDER
    )


def labels(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Return the latest label per capture from the table at ``labels_path``, defaulting to raw ``ground_truth``."""
    return (
        get_label_table(labels_path).read(spark)
        if labels_path
        else get_latest_labels(read_table(spark, data_dir, "ground_truth"))
    )


def read_labelled_scores(
    spark: SparkSession,
    data_dir: str,
    within: TimeRange = (None, None),
    labels_path: str | None = None,
) -> DataFrame:
    """Read captures that have both a valid score and a label. Null model versions become ``unknown``."""
    scores = extend(captures(spark, data_dir, HAS_SCORE, within), model_version=VERSION)
    return scores.join(labels(spark, data_dir, labels_path), "inference_id")
