"""Conversion of Python values to SQL literals."""


def text_literal(value: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped because Spark substitutes ``${...}`` before parsing."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float) -> str:
    """Build an exact SQL double literal. Spark would parse a bare ``0.7`` as a decimal."""
    return f"double('{float(value)!r}')"
