"""Jobs that train, store and evaluate models from the raw labelled export or recent labelled inferences."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudlens.frames import extend, materialize, melt
from fraudlens.functions.clock import to_timestamp_literal
from fraudlens.functions.numbers import is_probability
from fraudlens.functions.text import parse_integer
from fraudlens.models.ensemble import ModelError
from fraudlens.models.locations import LOCATION_STATE, Locations
from fraudlens.models.store import ModelStore, load_model
from fraudlens.models.training import BoostingConfig, fit_trees
from fraudlens.operators import evaluation, examples, scoring
from fraudlens.operators.examples import SEED
from fraudlens.operators.learning_curve import auc_by_round
from fraudlens.operators.skew import find_split_points
from fraudlens.plans.inputs import LIVE_VERSION, resolve_model, labels
from fraudlens.schemas import CATEGORICAL_FEATURES, FEATURES, REQUEST_FIELDS
from fraudlens.session import resolve_output_dir
from fraudlens.sources.baseline_store import BaselineStore
from fraudlens.sources.reports import replace_table
from fraudlens.sources.tables import read_deduplicated, read_table, spread

logger = logging.getLogger(__name__)


def prepare_training_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Encode the export as nine features and a label, and write invalid rows to ``rejected_examples`` with a reason.

    The column metadata marks the categorical features as nominal, as MLlib's ``VectorAssembler`` expects.
    """
    attr_types = {
        name: "nominal" if name in CATEGORICAL_FEATURES else "numeric"
        for name in FEATURES
    }
    features = (
        col(f"features.{name}").alias(
            name, metadata={"ml_attr": {"type": attr_types[name]}}
        )
        for name in FEATURES
    )
    valid_df = _quarantine_invalid_examples(
        read_table(spark, data_dir, "training_export"), resolve_output_dir(spark, out)
    )
    return valid_df.select("example_id", *features, "label")


def rule_labels(spark: SparkSession, data_dir: str, *, seed: int = SEED) -> DataFrame:
    """Label the export with the risk heuristic, to train a placeholder model when no ground truth is available."""
    labelled_df = examples.label_by_rule(
        read_table(spark, data_dir, "training_export"), "example_id", seed
    )
    return labelled_df.selectExpr("example_id", "base_risk", "noise", "rule_label")


def stratified_split(
    spark: SparkSession, data_dir: str, *, test_percent: int = 20, seed: int = SEED
) -> DataFrame:
    """Split the valid examples into train and test sets, preserving class proportions exactly."""
    valid_df = examples.select_valid_examples(
        read_table(spark, data_dir, "training_export")
    )
    return examples.with_stratified_split(
        valid_df.selectExpr("example_id", "label"), test_percent, seed
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of the valid examples and the class weights used in training."""
    return examples.compute_class_balance(
        examples.select_valid_examples(read_table(spark, data_dir, "training_export"))
    )


def location_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_version: str = LIVE_VERSION,
) -> DataFrame:
    """Fit a location-to-code dictionary and store it in ``models`` for a version that has not been trained yet."""
    store = ModelStore(f"{resolve_output_dir(spark, out)}/models")
    dictionary_df = examples.fit_location_dictionary(
        read_table(spark, data_dir, "training_export")
    )
    return store.add_locations(model_version, dictionary_df)


def apply_location_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
) -> DataFrame:
    """Encode logged locations with a stored dictionary, and include their integer-parsed values for comparison.

    If ``models`` is not given, a dictionary is first fitted on the training export and stored.
    """
    if not models:
        dictionary_df = location_dictionary(
            spark, data_dir, model_version=model_version
        )
    elif locations := ModelStore(models).locations(spark, model_version):
        dictionary_df = locations.table
    else:
        raise ModelError(
            f"Model {model_version!r} has no location dictionary in {models}"
        )
    split_points = find_split_points(
        read_table(spark, data_dir, "inference_log"), ["location"], ["inference_id"]
    )
    return examples.with_location_codes(
        read_deduplicated(spark, data_dir, "inference_log"), dictionary_df, split_points
    ).selectExpr(
        "inference_id",
        f"{LOCATION_STATE} AS state",
        "location_code",
        f"{parse_integer('location')} AS parsed_code",
    )


def auc_by_boosting_round(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
) -> DataFrame:
    """Compute a model's exact AUC on the valid examples after each boosting round, to show where it plateaus."""
    model = resolve_model(spark, data_dir, models, model_version)
    export_df = spread(read_table(spark, data_dir, "training_export"))
    return auc_by_round(
        examples.select_valid_examples(export_df, model.locations), model
    )


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_version: str | None = None,
    trees: int = BoostingConfig.trees,
    seed: int = SEED,
    label_by_rule: bool = False,
    code_locations: bool = False,
) -> DataFrame:
    """Train on 80% of the export, add the model to the store in ``models``, and score every example with it.

    The held-out AUC after each tree is stored with the version as ``auc_by_round``, and the final value is logged.
    ``label_by_rule`` trains a placeholder model on risk-heuristic labels, for use before ground truth is available.
    ``code_locations`` fits a location dictionary that every scoring job then applies, so the model can use place names.
    """
    out = resolve_output_dir(spark, out)
    store = ModelStore(f"{out}/models")
    version = _resolve_new_version(spark, store, model_version)
    export_df = read_table(spark, data_dir, "training_export")
    if label_by_rule:
        export_df = extend(
            examples.label_by_rule(export_df, "example_id", seed), label="rule_label"
        )
    if code_locations:
        store.add_locations(version, examples.fit_location_dictionary(export_df))
    valid_df = _quarantine_invalid_examples(
        export_df, out, store.locations(spark, version)
    )
    split_df = materialize(examples.with_stratified_split(valid_df, seed=seed))
    scored_df = _train_and_score(
        split_df, store, version, BoostingConfig(trees=trees, seed=seed)
    )
    return scored_df.selectExpr("example_id", "label", "split", "fraud_probability")


def retrain_on_recent_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    model_version: str | None = None,
    train_from: datetime = datetime(2025, 2, 24),
    test_from: datetime = datetime(2025, 4, 14),
    trees: int = BoostingConfig.trees,
    code_locations: bool = False,
) -> DataFrame:
    """Train a new version on recent labelled inferences to address drift, and evaluate it on the following weeks.

    Stores two artifacts with the version: a ``comparison`` of its test AUC with that of the logged scores, and a new
    monitoring ``baseline`` from the raw training rows. ``code_locations`` also fits a location dictionary on those rows.
    """
    store = ModelStore(f"{resolve_output_dir(spark, out)}/models")
    version = _resolve_new_version(spark, store, model_version)
    recent_df = read_deduplicated(
        spark,
        data_dir,
        "inference_log",
        f"captured_at >= {to_timestamp_literal(train_from)}",
    )
    labelled_df = recent_df.join(labels(spark, data_dir), "inference_id").selectExpr(
        "inference_id AS example_id",
        "label",
        f"IF(captured_at < {to_timestamp_literal(test_from)}, 'train', 'test') AS split",
        "fraud_probability AS logged_probability",
        *REQUEST_FIELDS,
    )
    if code_locations:
        store.add_locations(
            version,
            examples.fit_location_dictionary(labelled_df.filter("split = 'train'")),
        )
    split_df = materialize(scoring.encode(labelled_df, store.locations(spark, version)))
    scored_df = _train_and_score(split_df, store, version, BoostingConfig(trees=trees))

    score_sources = {
        "retrained": {"score": "fraud_probability"},
        "logged": {"score": "logged_probability"},
    }
    test_scores_df = melt(
        scored_df.filter("split = 'test'"), ["label"], "scores", score_sources
    ).filter(is_probability("score"))
    comparison_df = evaluation.count_auc_pairs(
        test_scores_df, ["scores"], "score"
    ).selectExpr("scores", evaluation.metric("auc"))
    for row in replace_table(
        comparison_df, store.artifact_path(version, "comparison")
    ).take(len(score_sources)):
        logger.info("Test AUC of the %s scores: %s", row.scores, row.auc)
    BaselineStore(store.artifact_path(version, "baseline")).write(
        split_df.filter("split = 'train'")
    )
    return scored_df.selectExpr(
        "example_id AS inference_id", "label", "split", "fraud_probability"
    )


def _quarantine_invalid_examples(
    export_df: DataFrame, out: str, locations: Locations | None = None
) -> DataFrame:
    replace_table(examples.rejected_examples(export_df), f"{out}/rejected_examples")
    return examples.select_valid_examples(export_df, locations)


def _resolve_new_version(
    spark: SparkSession, store: ModelStore, version: str | None
) -> str:
    version = version or datetime.now(UTC).strftime("trained-%Y%m%d-%H%M%S")
    if version in store.versions(spark):
        raise ModelError(
            f"Model {version!r} already exists in {store.path}, and stored versions are never replaced"
        )
    return version


def _train_and_score(
    split_df: DataFrame, store: ModelStore, version: str, config: BoostingConfig
) -> DataFrame:
    """Train and store a model, then score with the reloaded copy so that results match the scoring jobs."""
    store.add(fit_trees(split_df.filter("split = 'train'"), version, config))
    model = load_model(split_df.sparkSession, store.path, version)
    curve_df = auc_by_round(spread(split_df.filter("split = 'test'")), model)
    stored_curve_df = replace_table(
        curve_df, store.artifact_path(version, "auc_by_round")
    )
    logger.info(
        "Held-out AUC of model %s: %s",
        version,
        stored_curve_df.selectExpr("max_by(auc, round_no)").first()[0],
    )
    return scoring.score(split_df, model)
