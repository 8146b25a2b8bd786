"""DataFrame validation against the request and response schemas.

Request validation adds ``request``, a struct of the ten typed fields, and ``errors``, a comma-separated list of the
invalid fields in schema order. A row is valid if and only if ``errors`` is empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudlens.frames import extend, with_expensive_columns
from fraudlens.functions import json_fields
from fraudlens.functions.clock import iso_epoch_seconds
from fraudlens.functions.encoding import CATEGORY_CODES, number
from fraudlens.functions.literals import text_literal
from fraudlens.functions.numbers import is_probability
from fraudlens.functions.text import (
    decimal_text,
    join_failed_check_names,
    parse_integer,
)
from fraudlens.operators.bodies import parse_bodies, token_column
from fraudlens.schemas import NUMERIC_FIELDS, REQUEST_FIELDS

IS_VALID = "errors = ''"
IS_INVALID = "errors <> ''"

# Predicates that mark a typed request field as invalid. Every field except customer_id is nullable.
_VIOLATION_PREDICATES = {
    "customer_id": "IS NULL",
    "age": "NOT BETWEEN 0 AND 120",
    "tenure_months": "< 0",
    "transaction_value": "< 0",
    **{
        field: f"NOT IN ({', '.join(map(text_literal, codes))})"
        for field, codes in CATEGORY_CODES.items()
    },
}

RESPONSE_ERRORS = join_failed_check_names(
    {
        "fraud_flag": "fraud_flag IS NULL",
        "fraud_probability": f"{is_probability('fraud_probability')} IS NOT TRUE",
        "model_version": "model_version IS NULL",
    }
)


def validate_fields(df: DataFrame) -> DataFrame:
    """Validate requests stored as one column per field. Age and tenure may be strings."""
    dtypes = dict(df.dtypes)
    typed_exprs = {
        field: number(field, dtypes) if field in NUMERIC_FIELDS else field
        for field in REQUEST_FIELDS
    }
    return _validate(
        df, typed_exprs, {field: f"{field} IS NOT NULL" for field in REQUEST_FIELDS}
    )


def validate_json_bodies(df: DataFrame) -> DataFrame:
    """Validate requests stored as JSON in ``body``. If the body is not a JSON object, ``errors`` is ``'body'``."""
    token_cols = {field: token_column(field) for field in REQUEST_FIELDS}
    typed_exprs = {
        field: json_fields.as_string(token_col)
        for field, token_col in token_cols.items()
    }
    for field in ("age", "tenure_months"):
        quoted_int_expr = parse_integer(typed_exprs[field], zero_fraction=True)
        typed_exprs[field] = (
            f"coalesce({json_fields.as_integer(token_cols[field])}, {quoted_int_expr})"
        )
    for field, parse_fn in (
        ("event_created_at_ts", iso_epoch_seconds),
        ("transaction_value", decimal_text),
    ):
        typed_exprs[field] = (
            f"coalesce({json_fields.as_number(token_cols[field])}, {parse_fn(typed_exprs[field])})"
        )

    presence_exprs = {
        field: f"{token_col} IS NOT NULL" for field, token_col in token_cols.items()
    }
    validated_df = _validate(
        parse_bodies(df, REQUEST_FIELDS), typed_exprs, presence_exprs
    )
    return extend(validated_df, errors="IF(parsed, errors, 'body')").drop(
        "parsed", *token_cols.values()
    )


def route_by_validity(
    validated_df: DataFrame, passthrough_cols: Sequence[str], raw_cols: Sequence[str]
) -> DataFrame:
    """Label rows so that a single write partitioned by ``outcome`` separates ``valid`` from ``quarantined`` rows.

    All rows get the typed request fields as columns. Quarantined rows also retain ``raw_cols`` in the ``raw`` struct.
    """
    return validated_df.selectExpr(
        *passthrough_cols,
        "request.*",
        "errors",
        f"IF({IS_VALID}, NULL, struct({', '.join(raw_cols)})) AS raw",
        f"IF({IS_VALID}, 'valid', 'quarantined') AS outcome",
    )


def _validate(
    df: DataFrame, typed_exprs: dict[str, str], presence_exprs: dict[str, str]
) -> DataFrame:
    """Add ``request`` and ``errors``. A field is invalid if it is present but unparseable, or violates its rule."""
    violations = {
        field: f"({presence_exprs[field]} AND request.{field} IS NULL)"
        for field in REQUEST_FIELDS
    }
    for field, predicate in _VIOLATION_PREDICATES.items():
        violations[field] += f" OR request.{field} {predicate}"
    request_expr = (
        "named_struct("
        + ", ".join(f"'{field}', {expr}" for field, expr in typed_exprs.items())
        + ")"
    )
    return with_expensive_columns(
        with_expensive_columns(df, request=request_expr),
        errors=join_failed_check_names(violations),
    )
