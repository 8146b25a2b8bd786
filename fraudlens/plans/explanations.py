"""Jobs that compute feature attributions, monitor attribution drift, and recommend retraining."""

from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import cached, run_concurrently, materialize
from fraudlens.functions.clock import WEEK, expand_to_full_periods
from fraudlens.models.ensemble import Model
from fraudlens.operators import attribution
from fraudlens.operators.attribution import EXPLANATION_COLUMNS
from fraudlens.operators.drift import population_stability
from fraudlens.operators.predictions import flag_rates
from fraudlens.operators.retraining import compute_retrain_decisions
from fraudlens.operators.scoring import encode
from fraudlens.plans.inputs import (
    LIVE_VERSION,
    captures,
    resolve_baseline,
    resolve_model,
)
from fraudlens.schemas import MONITORED_FIELDS
from fraudlens.session import resolve_output_dir
from fraudlens.sources.reports import overwrite_periods
from fraudlens.sources.tables import read_table, spread


def feature_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
) -> DataFrame:
    """Compute exact Shapley values for each logged request's margin, using a typical training row as background."""
    model = resolve_model(spark, data_dir, models, model_version)
    background = attribution.row_background(
        model,
        attribution.compute_reference_row(
            _read_training_features(spark, data_dir, model)
        ),
    )
    return _compute_attributions(spark, data_dir, model, background)


def approx_feature_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
) -> DataFrame:
    """Approximate Shapley values using a summary of the full training set, rather than a sample, as background."""
    model = resolve_model(spark, data_dir, models, model_version)
    background = attribution.population_background(
        model, _read_training_features(spark, data_dir, model)
    )
    return _compute_attributions(spark, data_dir, model, background)


def attribution_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
    start: datetime | None = None,
    end: datetime | None = None,
    tolerance: float = 0.1,
) -> DataFrame:
    """Write weekly mean absolute attribution per feature to ``attribution_drift``, overwriting the processed weeks.

    Unlike per-feature histograms, this detects changes in feature interactions and ignores drift that does not
    affect the model.
    """
    model = resolve_model(spark, data_dir, models, model_version)
    time_range = expand_to_full_periods(start, end, WEEK)
    live_features = encode(
        captures(spark, data_dir, within=time_range), model.locations
    )
    report = attribution.attribution_drift(
        live_features,
        "week_start",
        _read_training_features(spark, data_dir, model),
        model,
        tolerance,
    )
    return overwrite_periods(
        report,
        f"{resolve_output_dir(spark, out)}/attribution_drift",
        "week_start",
        time_range,
    )


def top_feature_change(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
) -> DataFrame:
    """Check whether each week's top three features by attribution differ from those in training."""
    return _compute_top_features(
        captures(spark, data_dir),
        data_dir,
        resolve_model(spark, data_dir, models, model_version),
    )


def sustained_top_feature_change(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
    weeks: int = 2,
) -> DataFrame:
    """Detect sustained changes in the top three features by counting the consecutive weeks they persist."""
    top_features = top_feature_change(
        spark, data_dir, models=models, model_version=model_version
    )
    return attribution.top_feature_change_streaks(top_features, weeks)


def retrain_signal(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str | None = None,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
) -> DataFrame:
    """Recommend retraining when two drift signals persist together or the latest model is a quarter old."""

    def compute_weekly_top_features(captures_df: DataFrame) -> DataFrame:
        return _compute_top_features(
            captures_df, data_dir, resolve_model(spark, data_dir, models, model_version)
        )

    def compute_weekly_psi(captures_df: DataFrame) -> DataFrame:
        histograms, categories = resolve_baseline(
            spark, data_dir, baseline, "histograms", "categories"
        )
        return materialize(
            population_stability(captures_df, "week_start", histograms, categories)
        )

    with cached(
        captures(spark, data_dir).selectExpr(
            "week_start", "fraud_flag", *MONITORED_FIELDS
        )
    ) as captures_df:
        signals = run_concurrently(
            spark,
            partial(compute_weekly_top_features, captures_df),
            partial(compute_weekly_psi, captures_df),
        )
        deployments = read_table(spark, data_dir, "model_deployments")
        return compute_retrain_decisions(
            flag_rates(captures_df, "week_start"), *signals, deployments
        )


def _compute_attributions(
    spark: SparkSession, data_dir: str, model: Model, background: np.ndarray
) -> DataFrame:
    attributions = attribution.explain(
        encode(captures(spark, data_dir), model.locations), model, background
    )
    return attributions.selectExpr("inference_id", *EXPLANATION_COLUMNS)


def _compute_top_features(
    captures_df: DataFrame, data_dir: str, model: Model
) -> DataFrame:
    training_df = _read_training_features(captures_df.sparkSession, data_dir, model)
    drift = attribution.attribution_drift(
        encode(captures_df, model.locations), "week_start", training_df, model
    )
    return attribution.top_features(drift, "week_start")


def _read_training_features(
    spark: SparkSession, data_dir: str, model: Model
) -> DataFrame:
    return encode(
        spread(read_table(spark, data_dir, "training_export")), model.locations
    )
