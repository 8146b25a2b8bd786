"""Batch scoring of transactions: enrich as of event time, validate, encode and apply a model."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.functions.json_fields import to_flat_json
from fraudlens.functions.literals import double_literal
from fraudlens.models.ensemble import ModelError
from fraudlens.models.locations import LOCATION_STATE
from fraudlens.models.scorecard import EXAMPLE_SCORECARD
from fraudlens.models.store import ModelStore, load_models
from fraudlens.operators import scoring
from fraudlens.operators.activity import with_activity_for_subset
from fraudlens.operators.alerts import ALERT_THRESHOLD
from fraudlens.operators.demographics import enrich_as_of
from fraudlens.operators.scoring import FRAUD_THRESHOLD, UNKNOWN_VERSION, Predictor
from fraudlens.operators.validation import IS_VALID, validate_fields, route_by_validity
from fraudlens.plans.inputs import (
    CANDIDATE_VERSION,
    CODED_VERSION,
    LIVE_VERSION,
    resolve_model,
)
from fraudlens.schemas import REQUEST_FIELDS, RESPONSE_FIELDS
from fraudlens.session import resolve_output_dir
from fraudlens.sources.reports import replace_table
from fraudlens.sources.tables import read_deduplicated, read_table


def build_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each enriched transaction, valid or not, as a raw JSON request for a scoring service."""
    enriched = _read_enriched_transactions(spark, data_dir)
    payload_expr = to_flat_json(REQUEST_FIELDS, dict(enriched.dtypes))
    return enriched.selectExpr("event_id", "customer_id", f"{payload_expr} AS payload")


def validate_transactions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Store valid and quarantined transactions apart in ``checked_transactions``, the latter with their raw values."""
    stored = replace_table(
        _route_transactions(spark, data_dir),
        f"{resolve_output_dir(spark, out)}/checked_transactions",
        "outcome",
    )
    return stored.selectExpr("event_id", f"{IS_VALID} AS valid", "errors")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine model features of every valid transaction, encoded exactly as in training."""
    return _encode_valid_transactions(spark, data_dir).selectExpr(
        "event_id", "features.*"
    )


def batch_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Backfill ``scored_transactions``, partitioned into valid and quarantined rows. A rerun overwrites both."""
    model = resolve_model(spark, data_dir, models, model_version)
    scored = scoring.score_valid(
        scoring.encode(_route_transactions(spark, data_dir)), model, threshold
    )
    stored = replace_table(
        scored, f"{resolve_output_dir(spark, out)}/scored_transactions", "outcome"
    )
    return stored.filter("outcome = 'valid'").selectExpr(
        "event_id", "customer_id", *RESPONSE_FIELDS
    )


def score_with_location_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    model_version: str = CODED_VERSION,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Backfill ``scored_transactions`` with a model that has a location dictionary, so that place names count.

    Without a store in ``models``, the delivered coded models and their dictionaries are first added to the one below
    ``out``. Locations match exactly; one that the dictionary lacks scores like a missing one, and is never added.
    """
    out = resolve_output_dir(spark, out)
    store = ModelStore(models or f"{out}/models")
    if not models:
        store.add_coded(
            *(
                read_table(spark, data_dir, name)
                for name in ("coded_model_nodes", "model_locations")
            )
        )
    model = load_models(spark, store.path, [model_version]).get(model_version)
    if not (model and model.locations):
        raise ModelError(
            f"There is no model {model_version!r} with a location dictionary in {store.path}"
        )
    scored = scoring.score_valid(
        scoring.encode(_route_transactions(spark, data_dir)), model, threshold
    )
    stored = replace_table(scored, f"{out}/scored_transactions", "outcome").filter(
        "outcome = 'valid'"
    )
    location_state_expr = f"{LOCATION_STATE} AS location_state"
    return stored.selectExpr(
        "event_id",
        "customer_id",
        location_state_expr,
        "location_code",
        *RESPONSE_FIELDS,
    )


def alert_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    model_version: str = LIVE_VERSION,
    alert_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return the transactions that meet the alert threshold, with customer demographics and recent activity."""
    scored = scoring.score(
        _encode_valid_transactions(spark, data_dir),
        resolve_model(spark, data_dir, models, model_version),
    )
    alerts = scored.filter(
        f"fraud_probability >= {double_literal(alert_threshold)}"
    ).drop("arrived_at")
    return with_activity_for_subset(alerts, read_table(spark, data_dir, "transactions"))


def score_by_deployment(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Score each transaction with the version and threshold that were live when it arrived.

    Input model versions are first added to the ``models`` store, which retains earlier versions for rollbacks.
    """
    store = ModelStore(f"{resolve_output_dir(spark, out)}/models")
    store.add(read_table(spark, data_dir, "model_nodes"))
    history = scoring.collect_deployment_history(
        read_table(spark, data_dir, "model_deployments")
    )
    models = load_models(
        spark, store.path, {deployment.model_version for deployment in history}
    )
    scored = scoring.score_as_deployed(
        _encode_valid_transactions(spark, data_dir), "arrived_at", history, models
    )
    return scored.selectExpr("event_id", "deployment_id", "status", *RESPONSE_FIELDS)


def score_with_supplied_model(
    spark: SparkSession,
    data_dir: str,
    *,
    predictor: Predictor = EXAMPLE_SCORECARD,
    threshold: float = 0.4,
    model_version: str = UNKNOWN_VERSION,
) -> DataFrame:
    """Score valid transactions with a caller-supplied predictor instead of a stored tree ensemble."""
    scored = scoring.score_with_predictor(
        _encode_valid_transactions(spark, data_dir), predictor, threshold, model_version
    )
    return scored.selectExpr("event_id", *RESPONSE_FIELDS)


def rescore_inference_log(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    model_version: str = CANDIDATE_VERSION,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Rescore all logged requests with a candidate model, and show which decisions would change.

    The log is not modified; the new scores are written to the ``models`` store as that version's ``rescores`` artifact.
    """
    logged_requests = read_deduplicated(spark, data_dir, "inference_log").selectExpr(
        "inference_id", "fraud_flag AS old_flag", *REQUEST_FIELDS
    )
    scored = scoring.score(
        scoring.encode(logged_requests),
        resolve_model(spark, data_dir, models, model_version),
        threshold,
    )
    flag_change_expr = """CASE WHEN old_flag IS NULL THEN 'unscored' WHEN old_flag = fraud_flag THEN 'same'
        WHEN fraud_flag THEN 'raised' ELSE 'cleared' END"""
    rescores = scored.selectExpr(
        "inference_id",
        "fraud_probability AS new_probability",
        "fraud_flag AS new_flag",
        f"{flag_change_expr} AS flag_change",
    )
    store = ModelStore(f"{resolve_output_dir(spark, out)}/models")
    return replace_table(rescores, store.artifact_path(model_version, "rescores"))


def _read_enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_as_of(
        read_table(spark, data_dir, "transactions"),
        read_table(spark, data_dir, "demographic_changes"),
    )


def _route_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_by_validity(
        validate_fields(_read_enriched_transactions(spark, data_dir)),
        ["event_id", "arrived_at"],
        REQUEST_FIELDS,
    )


def _encode_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = validate_fields(_read_enriched_transactions(spark, data_dir)).filter(
        IS_VALID
    )
    return scoring.encode(valid.selectExpr("event_id", "arrived_at", "request.*"))
