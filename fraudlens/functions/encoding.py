"""Feature encoding for raw request fields, shared by training and scoring."""

from collections.abc import Mapping

from fraudlens.functions.clock import assume_utc, epoch_seconds
from fraudlens.functions.numbers import finite
from fraudlens.functions.text import parse_integer, trim_whitespace

# Category codes used to train the models. Unlisted genders map to 0; the other three fields allow only listed values.
GENDER_CODES = {"male": 1, "female": 2}
CATEGORY_CODES = {
    "subscription_type": {"FREE": 0, "STANDARD": 1, "PREMIUM": 2},
    "income_bracket": {"LOW": 0, "MED": 1, "HIGH": 2},
    "channel_type": {"ONLINE": 0, "IN-STORE": 1},
}


def _code(text: str, codes: Mapping[str, int], case_func: str) -> str:
    """Look up a category code. Most values match exactly, so trimming and case normalization run only on a miss."""
    lookup = (
        "map(" + ", ".join(f"'{name}', {code}" for name, code in codes.items()) + ")"
    )
    return f"coalesce(try_element_at({lookup}, {text}), try_element_at({lookup}, {case_func}({trim_whitespace(text)})))"


def gender_code(gender: str) -> str:
    """Encode a gender, ignoring case and surrounding whitespace. Only null is treated as missing."""
    return f"IF({gender} IS NULL, NULL, coalesce({_code(gender, GENDER_CODES, 'lower')}, 0))"


def category_code(field: str) -> str:
    """Encode a categorical field, ignoring case and surrounding whitespace. Null and unknown values map to null."""
    return _code(field, CATEGORY_CODES[field], "upper")


def is_unknown_category(field: str) -> str:
    """Check whether a categorical field has a non-null value with no category code."""
    return f"({field} IS NOT NULL AND {category_code(field)} IS NULL)"


def number(field: str, dtypes: Mapping[str, str]) -> str:
    """Convert a request field to a number based on its column type. Unparseable strings and NaN become null."""
    match dtypes[field]:
        case "string":
            return parse_integer(field, zero_fraction=True)
        case "timestamp":
            return epoch_seconds(field)
        case "timestamp_ntz":
            return epoch_seconds(assume_utc(field))
        case "double" | "float":
            return f"IF(isnan({field}), NULL, {field})"
        case _:
            return field


def finite_number(field: str, dtypes: Mapping[str, str]) -> str:
    """Convert a numeric request field to a double, or null if it is not a finite number."""
    return f"double({finite(field) if dtypes[field] in ('double', 'float') else number(field, dtypes)})"


def features(dtypes: Mapping[str, str]) -> str:
    """Build a struct of the nine model features as 32-bit floats. Missing values are null."""
    feature_exprs = {
        "age": number("age", dtypes),
        "gender_code": gender_code("gender"),
        "location": parse_integer("location"),
        "subscription_type_code": category_code("subscription_type"),
        "tenure_months": number("tenure_months", dtypes),
        "income_bracket_code": category_code("income_bracket"),
        "event_created_at_ts": number("event_created_at_ts", dtypes),
        "transaction_value": number("transaction_value", dtypes),
        "channel_code": category_code("channel_type"),
    }
    return (
        "named_struct("
        + ", ".join(f"'{name}', float({expr})" for name, expr in feature_exprs.items())
        + ")"
    )
