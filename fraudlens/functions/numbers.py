"""Floating-point validation, exact ratio comparison, binary search and deterministic random numbers."""

from fractions import Fraction

Ratio = tuple[str, str]


def finite(number: str) -> str:
    """Replace NaN and infinite values with null. This relies on Spark ordering NaN above infinity."""
    return f"IF(abs(double({number})) < double('inf'), {number}, NULL)"


def is_probability(number: str) -> str:
    """Check whether a number is in [0, 1]."""
    return f"({number} >= 0 AND {number} <= 1)"


def snap_to_zero(number: str, tolerance: float = 1e-9) -> str:
    """Replace values within ``tolerance`` of zero with zero to suppress rounding error."""
    return f"IF(abs({number}) <= {tolerance:e}, 0D, {number})"


def compare_ratios(ratio: Ratio, threshold: float, baseline: Ratio = ("0", "1")) -> str:
    """Return the sign of ``ratio - baseline - threshold``, or null if a denominator is zero.

    Ratios are (numerator, denominator) counts and ``threshold`` is treated as an exact decimal, so a rate of exactly
    1/20 never exceeds 0.05. The comparison falls back to doubles only if the cross products overflow 38 digits.
    """
    bound = Fraction(str(threshold))
    (a, b), (c, d) = ratio, baseline

    def multiply(left: str, right: str, factor: int) -> str:
        return f"try_multiply(try_multiply(CAST({left} AS decimal(38, 0)), {right}), {factor})"

    difference = f"try_subtract({multiply(a, d, bound.denominator)}, {multiply(c, b, bound.denominator)})"
    exact_sign = f"sign(try_subtract({difference}, {multiply(b, d, bound.numerator)}))"
    approx_sign = f"sign(double({a}) / double({b}) - double({c}) / double({d}) - {float(threshold)!r}D)"
    return f"IF(({b}) > 0 AND ({d}) > 0, coalesce({exact_sign}, {approx_sign}), NULL)"


def binary_search_steps(size: int) -> list[int]:
    """Return the descending power-of-two step sizes for a binary search over ``size`` sorted values."""
    return [2**bit for bit in reversed(range(max(size, 1).bit_length()))]


def count_at_most(
    sorted_array: str, size: int, value: str, *, strict: bool = False
) -> str:
    """Count the elements ``<= value`` (``< value`` if ``strict``) in an ascending array of length ``size``."""
    next_index = f"IF(get({sorted_array}, found + step - 1) {'<' if strict else '<='} {value}, found + step, found)"
    return f"aggregate(array({', '.join(map(str, binary_search_steps(size)))}), 0, (found, step) -> {next_index})"


def uniform(key: str, seed: int, salt: str) -> str:
    """Hash a key and seed to a deterministic pseudo-random double in [0, 1). Different salts give independent draws."""
    return f"(shiftrightunsigned(xxhash64('{salt}', {seed}L, {key}), 11) / {2**53}D)"
