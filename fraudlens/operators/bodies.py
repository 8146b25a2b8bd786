"""JSON body parsing for requests and queue messages."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from fraudlens.frames import with_expensive_columns
from fraudlens.functions import json_fields


def token_column(key: str) -> str:
    """Return the name of the column in which :func:`parse_bodies` stores the JSON token for ``key``."""
    return f"_token_{key}"


def parse_bodies(df: DataFrame, keys: Collection[str]) -> DataFrame:
    """Parse ``body``, adding a ``parsed`` flag and one token column per key.

    If the body is not a JSON object, it is not marked as parsed and all its tokens are null.
    """
    documents = with_expensive_columns(df, _json=json_fields.parse_object("body", keys))
    validated = with_expensive_columns(documents, parsed=json_fields.is_object("_json"))
    token_exprs = {
        token_column(key): f"IF(parsed, {json_fields.get_token('_json', key)}, NULL)"
        for key in keys
    }
    return with_expensive_columns(validated, **token_exprs).drop("_json")
