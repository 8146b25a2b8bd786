"""Helpers for parsing numbers from raw strings and formatting them with exact rounding."""

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. The built-in ``trim`` removes only spaces."""
    return f"btrim({text}, '{''.join(map(chr, WHITE_SPACE))}')"


def parse_integer(text: str, *, zero_fraction: bool = False) -> str:
    """Parse optionally signed ASCII digits as a bigint, or return null if invalid or out of range.

    Surrounding whitespace and single underscores between digits are allowed. With ``zero_fraction``, a suffix such as
    ``.0`` is also accepted.
    """
    suffix = r"(?:\.0++)?" if zero_fraction else ""
    pattern = rf"(?U)\A\s*+([+-]?[0-9]++(?:_[0-9]++)*+){suffix}\s*+\z"
    return f"try_cast(replace(nullif(regexp_extract({text}, r'{pattern}', 1), ''), '_', '') AS bigint)"


def decimal_text(text: str) -> str:
    """Parse a decimal string with optional padding, sign, fraction and exponent as a double, or null if invalid."""
    pattern = (
        r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
    )
    return f"try_cast(regexp_extract({text}, r'{pattern}', 1) AS double)"


def join_failed_check_names(conditions: dict[str, str]) -> str:
    """Return the comma-separated names of the conditions that are true, or an empty string if there are none."""
    return (
        "concat_ws(',', "
        + ", ".join(f"IF({expr}, '{name}', NULL)" for name, expr in conditions.items())
        + ")"
    )


def format_fraction(number: str, decimals: int) -> str:
    """Format a double in [0, 1] to a fixed number of decimal places, rounding its exact binary value half to even."""
    # The JVM treats half a unit in the last decimal place as an exact tie, even if its binary value is slightly larger.
    half_unit = float(f"5e-{decimals + 1}")
    formatted = f"format_number({number}, '0.{'0' * decimals}')"
    return f"IF({number} = {half_unit!r}D, '{half_unit:.{decimals}f}', {formatted})"


def format_fixed_point(number: str, decimals: int) -> str:
    """Format any double with the same rounding as :func:`format_fraction`, without thousands separators.

    The JVM formats at most 17 significant digits, so the integer part is formatted separately.
    """
    magnitude = f"abs({number})"
    fraction = f"CAST({format_fraction(f'{magnitude} % 1', decimals)} AS decimal({decimals + 1}, {decimals}))"
    return f"""concat(IF(startswith(string({number}), '-'), '-', ''), CASE
        WHEN {magnitude} < 1e18 THEN string(bigint({magnitude}) + {fraction})
        WHEN {magnitude} < double('inf') THEN concat({_format_large_integer(magnitude)}, '.{"0" * decimals}')
        WHEN {magnitude} IS NOT NULL THEN IF(isnan({magnitude}), 'nan', 'inf') END)"""


def _format_large_integer(number: str) -> str:
    """Format a double >= 1e18 exactly by repeatedly doubling its mantissa, stored in 18-digit groups."""
    base = 10**18
    exponent = f"(int(log2({number})) - 55)"
    mantissa = (
        f"array_append(array_repeat(0L, 17), bigint({number} / pow(2, {exponent})))"
    )
    doubled = f"transform(groups, (digits, i) -> digits * 2 % {base} + IF(get(groups, i + 1) >= {base // 2}, 1, 0))"
    digit_groups = (
        f"aggregate(sequence(1, {exponent}), {mantissa}, (groups, step) -> {doubled})"
    )
    return f"ltrim('0', array_join(transform({digit_groups}, digits -> lpad(string(digits), 18, '0')), ''))"
