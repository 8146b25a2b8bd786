"""Jobs that evaluate model scores against investigators' ground-truth labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import union_by_name
from fraudlens.functions.clock import (
    DAY,
    in_time_range,
    to_timestamp_literal,
    expand_to_full_periods,
)
from fraudlens.models.store import iter_model_batches
from fraudlens.operators import evaluation, scoring
from fraudlens.operators.alerts import ALERT_THRESHOLD
from fraudlens.operators.evaluation import METRICS, metric
from fraudlens.operators.labels import IS_VALID_LABEL, attach_labels, get_latest_labels
from fraudlens.operators.predictions import HAS_SCORE
from fraudlens.operators.scoring import FRAUD_THRESHOLD
from fraudlens.plans.inputs import (
    VALIDATION_END,
    captures,
    get_label_table,
    read_labelled_scores,
    labels,
)
from fraudlens.session import resolve_output_dir
from fraudlens.sources.reports import read_result, overwrite_periods, replace_table
from fraudlens.sources.tables import read_table, table_path


def ground_truth_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    second_load_from: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Upsert late-arriving and revised labels into the ``labels`` table in two loads, and return the table."""
    table = get_label_table(f"{resolve_output_dir(spark, out)}/labels")
    valid_labels = read_table(spark, data_dir, "ground_truth").filter(IS_VALID_LABEL)
    table.merge(
        valid_labels.filter(in_time_range("confirmed_at", None, second_load_from))
    )
    table.merge(
        valid_labels.filter(in_time_range("confirmed_at", second_load_from, None))
    )
    return table.read(spark)


def join_ground_truth(
    spark: SparkSession, data_dir: str, *, as_of: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Join each logged score to the latest label confirmed by ``as_of``, marking unlabelled scores as pending."""
    labels_as_of = get_latest_labels(
        read_table(spark, data_dir, "ground_truth").filter(
            f"confirmed_at <= {to_timestamp_literal(as_of)}"
        )
    )
    joined = attach_labels(
        captures(spark, data_dir, f"captured_at <= {to_timestamp_literal(as_of)}"),
        labels_as_of,
    )
    return joined.selectExpr(
        "inference_id", "fraud_probability", "state", "label", "confirmed_at"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each logged model version."""
    counts = evaluation.count_auc_pairs(
        read_labelled_scores(spark, data_dir), ["model_version"], "fraud_probability"
    )
    return counts.selectExpr("model_version", "positives", "negatives", metric("auc"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weekly AUC to within 0.002, for logs too large to rank."""
    return evaluation.compute_approx_auc(
        read_labelled_scores(spark, data_dir), ["week_start"]
    )


def precision_recall(
    spark: SparkSession, data_dir: str, *, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision and recall by week and model version."""
    return evaluation.compute_confusion_matrix(
        read_labelled_scores(spark, data_dir),
        ["week_start", "model_version"],
        threshold,
    )


def score_calibration(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.1
) -> DataFrame:
    """Compare the confirmed fraud rate in each score bucket with the bucket's mean score."""
    return evaluation.compute_calibration(
        read_labelled_scores(spark, data_dir), ["model_version"], tolerance
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall for each alert threshold from 50% to 100%."""
    scores = captures(spark, data_dir, HAS_SCORE)
    return evaluation.sweep_thresholds(attach_labels(scores, labels(spark, data_dir)))


def model_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    constraints: str | None = None,
    stored_labels: str | None = None,
    validation_end: datetime = VALIDATION_END,
    start: datetime | None = None,
    end: datetime | None = None,
    tolerance: float = 0.05,
) -> DataFrame:
    """Flag the days when AUC, precision or recall falls below the validation baseline by more than the tolerance.

    Unless a ``constraints`` path is given, constraints are derived and written to ``model_quality_constraints``. Labels
    are read from the merged ``stored_labels`` table if given. Days from ``start`` (by default, all days after the
    validation period) are written to ``model_quality_report``; a rerun picks up late labels and overwrites those days.
    """
    out = resolve_output_dir(spark, out)
    if constraints:
        quality_constraints = read_result(spark, constraints)
    else:
        validation_scores = read_labelled_scores(
            spark, data_dir, (None, validation_end), stored_labels
        )
        derived_constraints = evaluation.build_quality_constraints(
            evaluation.compute_quality_counts(validation_scores, []), tolerance
        )
        quality_constraints = replace_table(
            derived_constraints, f"{out}/model_quality_constraints"
        )

    time_range = expand_to_full_periods(start or validation_end, end, DAY)
    monitored_scores = read_labelled_scores(spark, data_dir, time_range, stored_labels)
    daily_counts = evaluation.compute_quality_counts(monitored_scores, ["capture_date"])
    report = evaluation.with_violated_metrics(
        daily_counts, quality_constraints
    ).selectExpr(
        "capture_date",
        "positives + negatives AS labelled",
        *map(metric, METRICS),
        "violated",
        "array_size(violated) AS violations",
        "array_size(violated) > 0 AS alarm",
    )
    return overwrite_periods(
        report, f"{out}/model_quality_report", "capture_date", time_range
    ).drop("violated")


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    threshold: float = FRAUD_THRESHOLD,
    alert_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Score the same logged traffic with every stored version, to compare them before a release or a rollback."""
    model_batches = iter_model_batches(
        spark, models or table_path(data_dir, "model_nodes")
    )
    encoded = scoring.encode(
        attach_labels(captures(spark, data_dir), labels(spark, data_dir))
    )
    return union_by_name(
        *(
            evaluation.compare_models(encoded, batch, threshold, alert_threshold)
            for batch in model_batches
        )
    )
