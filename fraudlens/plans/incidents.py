"""One list of incidents for the model team, from the data, drift, fairness and model-quality monitors."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fraudlens.frames import run_concurrently, materialize, union_by_name, aggregate_by
from fraudlens.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    TimeRange,
    in_time_range,
    to_micros,
    expand_to_full_periods,
)
from fraudlens.operators import evaluation, fairness, predictions
from fraudlens.operators.fairness import GROUP
from fraudlens.operators.incidents import extract_alarms, group_alarms_into_incidents
from fraudlens.plans import data_quality, drift, explanations, model_quality
from fraudlens.plans.inputs import (
    LIVE_VERSION,
    VALIDATION_END,
    captures,
    read_labelled_scores,
)
from fraudlens.session import resolve_output_dir
from fraudlens.sources.baseline_store import BaselineStore
from fraudlens.sources.keyed_table import KeyedTable
from fraudlens.sources.reports import read_result, overwrite_periods, replace_table
from fraudlens.sources.tables import read_table

NOTIFICATION_SCHEMA = (
    "monitor string, subject string, started_at timestamp, ended_at timestamp"
)
# Its alarms only confirm those of the two fairness monitors, and open no incidents.
_BOOTSTRAP = "bias_bootstrap_interval"


def model_monitoring_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    baseline: str | None = None,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
    validation_end: datetime = VALIDATION_END,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run every model monitor on the weeks from ``start`` to ``end``, and list each unbroken run of alarms.

    A rerun replaces those weeks in ``model_alarms``. ``model_incidents`` is drawn from all stored alarms, so an
    incident that goes on is extended. ``model_notifications`` gets a record for each that overlaps none before it.
    """
    out, weeks = resolve_output_dir(spark, out), expand_to_full_periods(
        start, end, WEEK
    )
    if not baseline:
        baseline = resolve_output_dir(spark)
        export = read_table(spark, data_dir, "training_export")
        BaselineStore(baseline).write(export, "profile", "categories", "histograms")

    def monitor(job, *shape, **settings) -> DataFrame:
        report = job(
            spark,
            data_dir,
            **{"out": out, "start": weeks[0], "end": weeks[1]} | settings,
        )
        return extract_alarms(report, job.__name__, *shape)

    by_feature = ("week_start", WEEK, ["feature"])
    model = {"models": models, "model_version": model_version}
    first_judged = max(weeks[0] or validation_end, validation_end, key=to_micros)
    validated = {"validation_end": validation_end, "start": first_judged}
    found = run_concurrently(
        spark,
        partial(
            monitor,
            data_quality.data_quality_monitor,
            "hour_start",
            HOUR,
            baseline=baseline,
        ),
        partial(
            monitor,
            drift.feature_drift_monitor,
            *by_feature,
            "status = 'alert'",
            baseline=baseline,
        ),
        partial(
            monitor,
            drift.flag_rate_monitor,
            "capture_date",
            DAY,
            [],
            "status IN ('low', 'high')",
        ),
        partial(monitor, explanations.attribution_drift_monitor, *by_feature, **model),
        partial(
            monitor,
            model_quality.model_quality_monitor,
            "capture_date",
            DAY,
            **validated,
        ),
        partial(_fairness_alarms, spark, data_dir, weeks),
        partial(_calibration_alarms, spark, data_dir, weeks),
        partial(_score_shift_alarms, spark, data_dir, validation_end),
    )
    overwrite_periods(
        union_by_name(*found).filter(in_time_range("period_start", *weeks)),
        f"{out}/model_alarms",
        "period_start",
        weeks,
    )
    alarms = read_result(spark, f"{out}/model_alarms").filter(
        f"monitor <> '{_BOOTSTRAP}'"
    )
    incidents = replace_table(
        group_alarms_into_incidents(alarms), f"{out}/model_incidents"
    )
    _record_new_notifications(incidents, f"{out}/model_notifications")
    return incidents


def _fairness_alarms(spark: SparkSession, data_dir: str, weeks: TimeRange) -> DataFrame:
    metrics = fairness.compute_group_metrics(captures(spark, data_dir, within=weeks))
    metrics = materialize(
        fairness.with_imbalance_alarm(
            metrics, read_table(spark, data_dir, "training_export")
        )
    )
    intervals = materialize(fairness.compute_bootstrap_intervals(metrics))

    def confirmed(report: DataFrame, monitor: str, own_metric: str) -> DataFrame:
        verdicts = aggregate_by(
            intervals, GROUP, confirmed=f"bool_or(alarm AND {own_metric})"
        )
        return extract_alarms(
            report.join(verdicts, list(GROUP)), monitor, "week_start", WEEK, GROUP[1:]
        )

    return union_by_name(
        confirmed(
            fairness.with_bias_alarm(metrics), "bias_monitor", "metric <> 'imbalance'"
        ),
        confirmed(metrics, "group_imbalance", "metric = 'imbalance'"),
        extract_alarms(
            intervals, _BOOTSTRAP, "week_start", WEEK, [*GROUP[1:], "metric"]
        ),
    )


def _calibration_alarms(
    spark: SparkSession, data_dir: str, weeks: TimeRange
) -> DataFrame:
    gaps = evaluation.compute_calibration(
        read_labelled_scores(spark, data_dir, weeks), ["week_start", "model_version"]
    )
    return extract_alarms(
        gaps, "score_calibration", "week_start", WEEK, ["model_version", "bucket"]
    )


def _score_shift_alarms(
    spark: SparkSession, data_dir: str, baseline_end: datetime
) -> DataFrame:
    """A run of days may have begun before the range, so this reads the scores of the whole log."""
    runs = predictions.find_mean_shift_runs(
        captures(spark, data_dir, predictions.HAS_SCORE), baseline_end
    )
    return extract_alarms(
        runs, "rolling_score_mean", "capture_date", DAY, alarm="sustained"
    )


def _record_new_notifications(incidents: DataFrame, path: str) -> None:
    table = KeyedTable(
        path, NOTIFICATION_SCHEMA, ("monitor", "subject", "started_at"), ("ended_at",)
    )
    told = table.read(incidents.sparkSession).toDF(
        "told_monitor", "told_subject", "told_start", "told_end"
    )
    same = "monitor = told_monitor AND subject = told_subject AND started_at < told_end AND told_start < ended_at"
    table.merge(incidents.join(told, expr(same), "left_anti"))
