"""Strict parsing and serialization of flat JSON objects.

``from_json`` alone cannot distinguish ``7`` from ``"7"``, and it ignores content after the first value. To preserve
types, a space is inserted after every quote before parsing. This has no effect after a closing quote, but prefixes
every string with a marker. Each field is then read as a *token*: a string from which its JSON type can be inferred.
To detect trailing content, the body is wrapped in an envelope ending in a sentinel key. That key has no marker, so it
cannot come from the body, and it appears at the expected position only if the body contained exactly one value.
"""

from collections.abc import Iterable, Mapping

from fraudlens.functions.clock import exact_epoch_seconds
from fraudlens.functions.numbers import finite

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"


def parse_object(body: str, keys: Iterable[str]) -> str:
    """Parse the given top-level keys from JSON. Store the result in a column and read it with the functions below."""
    fields = ", ".join(f"` {key}` string" for key in keys)
    escaped_body = body
    # Rewrite escaped backslashes and quotes as Unicode escapes first, so every remaining quote is a string delimiter.
    for char in ("\\", '"'):
        escaped_body = rf"replace({escaped_body}, r'\{char}', r'\u{ord(char):04x}')"
    envelope = f"""concat('{{"items":[', replace({escaped_body}, '"', '" '), ',{{"closed":true}}]}}')"""
    return f"from_json({envelope}, 'items array<struct<{fields}, closed boolean>>, broken string', {_STRICT_JSON_OPTIONS})"


def is_object(parsed: str) -> str:
    """Check whether the input was exactly one well-formed JSON object. The result is never null."""
    has_sentinel = f"get({parsed}.items, 1).closed IS NOT NULL"
    return f"({parsed}.broken IS NULL AND get({parsed}.items, 0) IS NOT NULL AND {has_sentinel})"


def get_token(parsed: str, key: str) -> str:
    """Return a key's token, or null if the key is missing or its value is null. Duplicate keys use the last value."""
    return f"get({parsed}.items, 0).` {key}`"


def has_key(body: str, key: str) -> str:
    """Check whether an object contains a key, even with a null value. This reparses the JSON, so use it sparingly."""
    return f"array_contains(json_object_keys({body}), '{key}')"


def as_string(token: str) -> str:
    """Return the value of a JSON string, or null for any other token."""
    return f"IF(startswith({token}, ' '), substr({token}, 2), NULL)"


def as_number(token: str) -> str:
    """Return the value of a JSON number, or null for any other token.

    A numeric token starts with a sign or digit, or with a quote if it overflowed. These characters all sort between
    the space that prefixes strings and the letters and brackets that start other tokens.
    """
    return f"""IF({token} > '!' AND {token} < ':', try_cast(replace({token}, '"', '') AS double), NULL)"""


def as_integer(token: str) -> str:
    """Return an integral JSON number, such as 46 or 46.0, as a bigint. Other tokens and overflows become null."""
    number = f"try_cast({token} AS double)"
    return f"""CASE WHEN {token} < '-' OR {token} > ':' THEN NULL
        WHEN NOT contains({token}, '.') THEN try_cast({token} AS bigint)
        WHEN {number} % 1 = 0 AND {number} < {2**63}D THEN try_cast({number} AS bigint) END"""


def as_display_string(token: str) -> str:
    """Format a token for display: strings without quotes, all other values as JSON."""
    return f"IF(startswith({token}, ' '), substr({token}, 2), {token})"


def to_flat_json(columns: Iterable[str], dtypes: Mapping[str, str]) -> str:
    """Serialize columns to a JSON line, keeping nulls. Timestamps become epoch seconds; NaN and infinity become null."""
    serializers = {"timestamp": exact_epoch_seconds, "double": finite, "float": finite}
    fields = ", ".join(
        f"'{name}', {serializers.get(dtypes[name], str)(name)}" for name in columns
    )
    return f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"
