"""Homomorphic fingerprints of the multiset of a text's paragraphs, in built-in functions only.

A paragraph is a non-empty line. Its SHA-512 digest gives a vector of 128 odd numbers from -15 to 15, one per hex digit.
A fingerprint is the sum of such vectors, lane by lane modulo 2**16, kept as ``array<smallint>``. Therefore:

* texts with the same paragraphs in any order have the same fingerprint;
* paragraphs can be inserted or deleted without the rest of the text, and the fingerprints of documents add up to that
  of their shard or corpus;
* the vectors of different paragraphs are nearly orthogonal, so inner products tell how many paragraphs are shared.

Repeats of a paragraph count modulo 2**16. The hash detects accidents; it is not meant to withstand an attacker.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    conv,
    expr,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

NUM_LANES = 128
MODULUS = 1 << 16
_DIGITS_PER_WORD = 8


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace ``fingerprint``, that of each whole ``text``, however long. No shuffle.

    A null or empty text has the zero vector. Rows are independent: repeated ones stay, other columns pass through, and
    an empty table stays empty.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint(text: Column) -> Column:
    """The sum of the vectors of a text's paragraphs."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")

    def lanes_of(words: Column) -> Column:
        def lane(shift: Column) -> Column:
            def add_digit(total: Column, word: Column) -> Column:
                return total + call_function("shiftright", word, shift).bitwiseAND(15)

            return _centered_mod(
                2 * aggregate(words, lit(0).cast("long"), add_digit)
                - 15 * size(words).cast("long")
            )

        return transform(sequence(lit(4 * _DIGITS_PER_WORD - 4), lit(0), lit(-4)), lane)

    def all_lanes(digests: Column) -> Column:
        def words_at(start: Column) -> Column:
            return transform(
                digests, lambda digest: _parse_hex(digest, start, _DIGITS_PER_WORD)
            )

        starts = sequence(lit(1), lit(NUM_LANES), lit(_DIGITS_PER_WORD))
        return flatten(
            transform(starts, lambda start: _bind_once(words_at(start), lanes_of))
        )

    return _bind_once(
        transform(paragraphs, lambda paragraph: sha2(paragraph, 512)), all_lanes
    )


def insert(lanes: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of ``text`` are inserted anywhere."""
    return zip_with(
        lanes,
        fingerprint(text),
        lambda lane, change: _centered_mod(lane.cast("long") + change),
    )


def delete(lanes: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of ``text`` are deleted. This undoes :func:`insert`."""
    return zip_with(
        lanes,
        fingerprint(text),
        lambda lane, change: _centered_mod(lane.cast("long") - change),
    )


def aggregate_fingerprints(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One ``fingerprint`` per group: that of all its texts together. Each task sums its share before the shuffle."""
    lanes = ", ".join(
        f"coalesce(sum(fingerprint[{lane}]), 0)" for lane in range(NUM_LANES)
    )
    return rows.groupBy(*keys).agg(
        transform(expr(f"array({lanes})"), _centered_mod).alias("fingerprint")
    )


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """From 0 to 1, and 1 only for equal fingerprints: the Tanimoto coefficient of the two vectors.

    It estimates the Jaccard similarity of the two sets of paragraphs, with a standard error of about 0.05.
    """

    def total(term: Callable[[Column, Column], Column]) -> Column:
        terms = zip_with(left.cast("array<long>"), right.cast("array<long>"), term)
        return aggregate(
            terms, lit(0).cast("long"), lambda so_far, value: so_far + value
        )

    def coefficient(sums: Column) -> Column:
        return when(sums.distance == 0, 1.0).otherwise(
            sums.shared / (sums.shared + sums.distance)
        )

    shared = greatest(total(lambda a, b: a * b), lit(0))
    distance = total(lambda a, b: (a - b) * (a - b))
    return _bind_once(
        struct(shared.alias("shared"), distance.alias("distance")), coefficient
    )


def to_hex(lanes: Column) -> Column:
    """A fingerprint as text, with four hex digits per lane."""
    digits = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, lit(MODULUS))), 4, "0")
    )
    return lower(array_join(digits, ""))


def from_hex(text: Column) -> Column:
    """The inverse of :func:`to_hex`."""
    starts = sequence(lit(1), lit(4 * NUM_LANES), lit(4))
    return _bind_once(
        text,
        lambda digits: transform(
            starts, lambda start: _centered_mod(_parse_hex(digits, start, 4))
        ),
    )


def _parse_hex(digits: Column, start: Column, length: int) -> Column:
    return conv(substring(digits, start, length), 16, 10).cast("long")


def _centered_mod(lane: Column) -> Column:
    """The residue nearest to zero."""
    return (pmod(lane + MODULUS // 2, lit(MODULUS)) - MODULUS // 2).cast("smallint")


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind a value to a variable. An expression that stands inside a lambda is evaluated anew for every element."""
    return transform(array(value), use)[0]
