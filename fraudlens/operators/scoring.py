"""Feature encoding and model scoring. Every step maps over Arrow batches and requires no shuffle."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf

from fraudlens.frames import extend, with_expensive_columns
from fraudlens.functions import encoding
from fraudlens.functions.literals import double_literal, text_literal
from fraudlens.functions.numbers import count_at_most, is_probability
from fraudlens.functions.text import format_fraction
from fraudlens.models.ensemble import Model, sum_table_lookups, feature_matrix
from fraudlens.models.locations import Locations
from fraudlens.operators.validation import IS_VALID
from fraudlens.schemas import FEATURES, RESPONSE_FIELDS

FRAUD_THRESHOLD = 0.5
UNKNOWN_VERSION = "unknown"
MAX_DEPLOYMENTS = 10_000

Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SuppliedModel:
    """A user-supplied model: any callable, or any object with a ``predict_proba`` or ``predict`` method.

    The predictor receives rows of nine 32-bit features, with NaN for missing values. For each row it returns either
    both class probabilities or only the fraud probability.
    """

    predictor: Predictor
    version: str = UNKNOWN_VERSION
    locations: Locations | None = None


def encode(
    requests_df: DataFrame, locations: Locations | None = None, *, strict: bool = False
) -> DataFrame:
    """Add the ``features`` struct, encoding unparseable values as missing.

    With ``strict``, an unknown category fails the job instead.
    """
    features_expr = encoding.features(dict(requests_df.dtypes))
    if strict:
        for field in encoding.CATEGORY_CODES:
            error_expr = f"raise_error('Unknown {field}: ' || {field})"
            features_expr = f"IF({encoding.is_unknown_category(field)}, {error_expr}, {features_expr})"
    return with_encoded_locations(
        extend(requests_df, features=features_expr), locations
    )


def with_encoded_locations(
    encoded_df: DataFrame, locations: Locations | None, condition: str = "true"
) -> DataFrame:
    """Encode the raw location with a model's location dictionary, if it has one.

    This is a separate step so that all model versions can share the rest of the feature encoding.
    """
    return locations.recode(encoded_df, condition) if locations else encoded_df


def probability(margin_expr: str) -> str:
    """Return a SQL expression that applies the logistic function to a margin."""
    return f"(1 / (1 + exp(-{margin_expr})))"


def margin(model: Model, features_col: str = "features") -> Column:
    """Return the raw margin (the sum of leaf values). The location must already be encoded for this model."""
    return _output(model, features_col)


def _output(model: Model | SuppliedModel, features_col: str) -> Column:
    predict_fn = _get_predict_fn(model)

    def model_output(batch: pa.Array) -> pa.Array:
        return pa.array(predict_fn(feature_matrix(batch)))

    return make_arrow_udf(model_output, "double")(features_col)


def _get_predict_fn(model: Model | SuppliedModel) -> Callable[[np.ndarray], np.ndarray]:
    """Return the function that executors apply to a feature matrix.

    It outputs margins for a tree ensemble and probabilities for a supplied model.
    """
    if isinstance(model, Model):
        coder = model.coder
        leaf_values = model.leaf_values
        return lambda matrix: sum_table_lookups(leaf_values, coder.outcomes(matrix))
    predict = getattr(model.predictor, "predict_proba", None) or getattr(
        model.predictor, "predict", model.predictor
    )

    def predict_fraud_probability(matrix: np.ndarray) -> np.ndarray:
        scores = np.asarray(predict(matrix), dtype=np.float64)
        row_count = len(matrix)
        if scores.shape not in ((row_count,), (row_count, 1), (row_count, 2)):
            raise ValueError(
                f"The predictor returned shape {scores.shape} for {row_count} x {len(FEATURES)} features"
            )
        return scores if scores.ndim == 1 else scores[:, -1]

    return predict_fraud_probability


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated only once per row.

    It is marked nondeterministic because Spark would otherwise duplicate it into every filter on its result.
    """
    return arrow_udf(func, return_type).asNondeterministic()


def score(
    encoded_df: DataFrame,
    model: Model | SuppliedModel,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Score each row, replacing ``features`` with the fraud flag, fraud probability and model version."""
    scored_df = with_encoded_locations(encoded_df, model.locations).withColumn(
        "features", _output(model, "features")
    )
    probability_expr = _checked_probability(model, "features")
    return scored_df.selectExpr(
        *(
            column
            for column in scored_df.columns
            if column not in ("features", "fraud_probability")
        ),
        f"{probability_expr} >= {double_literal(threshold)} AS fraud_flag",
        f"{probability_expr} AS fraud_probability",
        f"{text_literal(model.version)} AS model_version",
    )


def score_valid(
    encoded_df: DataFrame,
    model: Model | SuppliedModel,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Apply :func:`score` to validated rows. Invalid rows are kept with null response fields."""
    return apply_to_valid_rows(encoded_df, lambda df: score(df, model, threshold))


def apply_to_valid_rows(
    encoded_df: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``score_fn`` to validated rows. Invalid rows are passed with null features and get null response fields."""
    scored_df = score_fn(extend(encoded_df, features=f"IF({IS_VALID}, features, NULL)"))
    return extend(
        scored_df,
        **{field: f"IF({IS_VALID}, {field}, NULL)" for field in RESPONSE_FIELDS},
    )


def score_with_predictor(
    encoded_df: DataFrame,
    predictor: Predictor,
    threshold: float = FRAUD_THRESHOLD,
    version: str = UNKNOWN_VERSION,
) -> DataFrame:
    """Wrap ``predictor`` in a :class:`SuppliedModel` and apply :func:`score`."""
    return score(encoded_df, SuppliedModel(predictor, version), threshold)


def _checked_probability(model: Model | SuppliedModel, output_col: str) -> str:
    """Return the probability as a SQL expression. A value outside [0, 1] indicates a broken model and fails the job."""
    value = probability(output_col) if isinstance(model, Model) else output_col
    error_msg = text_literal(
        f"Model {model.version!r} gave a probability outside 0 to 1: "
    )
    return f"IF({is_probability(value)}, {value}, raise_error(concat({error_msg}, coalesce(string({value}), 'null'))))"


def collect_deployment_history(deployments_df: DataFrame) -> list[Row]:
    """Collect deployments to the driver in chronological order. Raises if there are more than ``MAX_DEPLOYMENTS``."""
    columns = (
        "unix_micros(deployed_at) AS since",
        "deployment_id",
        "model_version",
        "fraud_threshold",
    )
    history = deployments_df.selectExpr(*columns).take(MAX_DEPLOYMENTS + 1)
    if len(history) > MAX_DEPLOYMENTS:
        raise ValueError(
            f"There are more than {MAX_DEPLOYMENTS} deployments; pass those of the period to score"
        )
    return sorted(history)


def score_as_deployed(
    df: DataFrame,
    time_col: str,
    history: list[Row],
    models: Mapping[str, Model | SuppliedModel],
) -> DataFrame:
    """Score each encoded row with the model version and threshold deployed as of ``time_col``, in a single pass.

    Adds ``deployment_id`` and ``status``, which is 503 if no deployment was active or its model is unavailable.
    """
    predict_fns = {version: _get_predict_fn(model) for version, model in models.items()}

    def deployed_output(versions: pa.Array, features: pa.Array) -> pa.Array:
        matrix = feature_matrix(features)
        outputs = np.full(len(features), np.nan)
        for version in predict_fns.keys() & set(versions.unique().to_pylist()):
            version_mask = (
                pc.equal(versions, version)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            outputs[version_mask] = predict_fns[version](matrix[version_mask])
        return pa.array(outputs)

    def to_array(values, element_type: str) -> str:
        return f"CAST(array({', '.join(values)}) AS array<{element_type}>)"

    start_times = to_array((f"{row.since}L" for row in history), "bigint")
    routed_df = extend(
        with_expensive_columns(
            df,
            _live=f"{count_at_most(start_times, len(history), f'unix_micros({time_col})')} - 1",
        ),
        deployment_id=f"get({to_array((f'{row.deployment_id}L' for row in history), 'bigint')}, _live)",
        model_version=f"get({to_array((text_literal(row.model_version) for row in history), 'string')}, _live)",
        _threshold=f"get({to_array((double_literal(row.fraud_threshold) for row in history), 'double')}, _live)",
    )
    score_expr = "double(NULL)"
    for version, model in models.items():
        is_active = f"model_version = {text_literal(version)}"
        routed_df = with_encoded_locations(routed_df, model.locations, is_active)
        score_expr = (
            f"IF({is_active}, {_checked_probability(model, '_output')}, {score_expr})"
        )
    output_df = routed_df.withColumn(
        "_output",
        make_arrow_udf(deployed_output, "double")("model_version", "features"),
    )
    status = f"IF({score_expr} IS NULL, 503, 200)"
    scored_df = extend(
        output_df,
        status=status,
        fraud_flag=f"{score_expr} >= _threshold",
        fraud_probability=score_expr,
    )
    return scored_df.drop("features", "location_code", "_live", "_threshold", "_output")


def audit_lines(scored_df: DataFrame) -> DataFrame:
    """Filter to rows with a customer ID, a fraud flag and a valid probability, and add a human-readable ``line``."""
    is_complete = f"customer_id IS NOT NULL AND fraud_flag IS NOT NULL AND {is_probability('fraud_probability')}"
    line_expr = (
        f"concat('customer_id=', customer_id, ' fraud_probability=', {format_fraction('abs(fraud_probability)', 4)}, "
        "' fraud_flag=', IF(fraud_flag, 'True', 'False'))"
    )
    return extend(scored_df.filter(is_complete), line=line_expr)
