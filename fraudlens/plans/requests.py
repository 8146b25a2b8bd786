"""Batch jobs that apply the scoring service's logic to raw JSON requests."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import computed, run_concurrently, extend
from fraudlens.operators import capture, scoring
from fraudlens.operators.validation import (
    IS_INVALID,
    IS_VALID,
    validate_json_bodies,
    route_by_validity,
)
from fraudlens.plans.inputs import LIVE_VERSION, resolve_model
from fraudlens.schemas import RESPONSE_FIELDS, TABLE_SCHEMAS
from fraudlens.session import resolve_output_dir
from fraudlens.sources.reports import replace_table, overwrite_text
from fraudlens.sources.tables import read_table, spread
from fraudlens.sources.timed_table import TimePartitionedTable

CAPTURE_SCHEMA = f"{TABLE_SCHEMAS['scoring_requests']}, status int, fraud_flag boolean, fraud_probability double, model_version string"


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bodies that are JSON objects into typed request rows. Fields of the wrong type become null."""
    return (
        _read_validated_requests(spark, data_dir)
        .filter("errors <> 'body'")
        .selectExpr("request_id", "request.*")
    )


def validate_requests(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Report each raw request's invalid fields and write valid and quarantined partitions to ``checked_requests``."""
    routed = route_by_validity(
        _read_validated_requests(spark, data_dir),
        ["request_id", "received_at"],
        ["body"],
    )
    stored = replace_table(
        routed, f"{resolve_output_dir(spark, out)}/checked_requests", "outcome"
    )
    return stored.selectExpr("request_id", f"{IS_VALID} AS valid", "errors")


def score_request_bodies(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    models: str | None = None,
    model_version: str | None = None,
    predictor: scoring.Predictor | None = None,
    threshold: float = scoring.FRAUD_THRESHOLD,
    capture_percent: float = 100.0,
) -> DataFrame:
    """Return a response for every raw request: status 200 with a score, or 422 if it is invalid.

    Writes ``responses``, ``rejected_requests``, ``audit_lines`` as text, and a ``capture`` log of raw requests and
    responses partitioned by hour. ``model_version`` selects a stored tree ensemble (the live version by default), or
    identifies the caller's ``predictor``.
    """
    out = resolve_output_dir(spark, out)
    if predictor:
        model = scoring.SuppliedModel(
            predictor, model_version or scoring.UNKNOWN_VERSION
        )
    else:
        model = resolve_model(spark, data_dir, models, model_version or LIVE_VERSION)
    requests = _read_validated_requests(spark, data_dir).selectExpr(
        "request_id", "received_at", "body", "errors", "request.*"
    )
    scored = scoring.score_valid(scoring.encode(requests), model, threshold)
    results = extend(
        scored,
        status=f"IF({IS_VALID}, 200, 422)",
        customer_id=f"IF({IS_VALID}, customer_id, NULL)",
    )
    response_cols = ("request_id", "status", "customer_id", *RESPONSE_FIELDS)
    capture_table = TimePartitionedTable(
        f"{out}/capture", CAPTURE_SCHEMA, "request_id", "received_at"
    )
    with computed(
        results.selectExpr(*response_cols, "received_at", "body", "errors")
    ) as materialised:
        rejected = materialised.filter(IS_INVALID).selectExpr(
            "request_id", "received_at", "body", "errors"
        )
        responses, *_ = run_concurrently(
            spark,
            lambda: replace_table(
                materialised.selectExpr(*response_cols), f"{out}/responses"
            ),
            lambda: replace_table(rejected, f"{out}/rejected_requests"),
            lambda: overwrite_text(
                scoring.audit_lines(materialised), f"{out}/audit_lines"
            ),
            lambda: capture_table.append(
                capture.sample(materialised, "request_id", capture_percent)
            ),
        )
    return responses


def sample_capture(
    spark: SparkSession, data_dir: str, *, percent: float = 20.0
) -> DataFrame:
    """Deterministically sample a percentage of raw requests for the capture log, so retries select the same rows."""
    return capture.sample(
        read_table(spark, data_dir, "scoring_requests"), "request_id", percent
    )


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_json_bodies(spread(read_table(spark, data_dir, "scoring_requests")))
