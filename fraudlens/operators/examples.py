"""Training examples: encoding, labelling by rule, splitting, class balance and the location dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fraudlens.frames import extend, aggregate_by
from fraudlens.functions.encoding import (
    CATEGORY_CODES,
    category_code,
    is_unknown_category,
)
from fraudlens.functions.numbers import uniform
from fraudlens.functions.text import join_failed_check_names
from fraudlens.models.locations import Locations
from fraudlens.operators.labels import IS_VALID_LABEL
from fraudlens.operators.ordered import (
    PRECEDING_FRAME,
    materialize_with_running_aggregates,
    over_clause,
)
from fraudlens.operators.scoring import encode
from fraudlens.operators.skew import SplitPoints, salted_left_join

SEED = 42
TEST_PERCENT = 20

_REJECTION_REASONS = join_failed_check_names(
    {
        **{field: is_unknown_category(field) for field in CATEGORY_CODES},
        "label": f"({IS_VALID_LABEL}) IS NOT TRUE",
    }
)

# Risk heuristic: the weight of each risk factor, the noise weight, and the threshold for labelling a row as fraud.
_RISK_FACTOR_WEIGHTS = {
    "transaction_value > 300 AND NOT isnan(transaction_value)": 0.35,
    "tenure_months < 6": 0.25,
    f"{category_code('subscription_type')} = {CATEGORY_CODES['subscription_type']['PREMIUM']}": 0.15,
}
_NOISE_WEIGHT = 0.25
_RISK_THRESHOLD = 0.55


def select_valid_examples(
    export: DataFrame, locations: Locations | None = None
) -> DataFrame:
    """Return the id, raw location, ``features`` and label of rows with a valid label and no unknown categories."""
    valid_df = encode(export.filter(f"{_REJECTION_REASONS} = ''"), locations)
    return valid_df.selectExpr("example_id", "location", "features", "label")


def rejected_examples(export: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with the invalid fields listed in ``reason``."""
    return extend(export, reason=_REJECTION_REASONS).filter("reason <> ''")


def label_by_rule(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``base_risk``, deterministic per-key ``noise``, and a ``rule_label`` to use in place of ground truth."""
    risk_expr = " + ".join(
        f"IF({condition}, {weight}D, 0D)"
        for condition, weight in _RISK_FACTOR_WEIGHTS.items()
    )
    scored_df = extend(df, base_risk=risk_expr, noise=uniform(key, seed, "risk"))
    return extend(
        scored_df,
        rule_label=f"int(base_risk + {_NOISE_WEIGHT}D * noise > {_RISK_THRESHOLD}D)",
    )


def _test_size_expr(count_expr: str, percent: int) -> str:
    return f"(({count_expr} * {percent} + 50) div 100)"


def with_stratified_split(
    examples: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``split``, assigning exactly ``test_percent`` of each 0/1 label to ``test``, rounded to the nearest row.

    Test examples are selected in order of a seeded hash of their id. Hashes are uniform, so counting them in 65,536
    buckets locates the bucket containing each label's cutoff, and only that bucket needs sorting. The two cutoffs
    are then broadcast, so the examples themselves are not shuffled.
    """
    hashed_df = extend(examples, _draw=f"xxhash64('split', {seed}L, example_id)")
    hashes = hashed_df.filter(IS_VALID_LABEL).selectExpr(
        "label", "shiftright(_draw, 48) AS range_no", "_draw", "example_id"
    )
    test_size = _test_size_expr("sum(size) OVER (PARTITION BY label)", test_percent)
    buckets = extend(
        aggregate_by(hashes, ["label", "range_no"], size="count(*)"),
        still_wanted=f"{test_size} - coalesce(sum(size) {over_clause(['label'], ['range_no'], PRECEDING_FRAME)}, 0)",
    )
    boundary_df = hashes.join(
        broadcast(buckets.filter("still_wanted BETWEEN 1 AND size")),
        ["label", "range_no"],
    )
    ranked_df = extend(
        boundary_df,
        place=f"row_number() {over_clause(['label'], ['_draw', 'example_id'])}",
    )
    cutoffs = ranked_df.filter("place = still_wanted").selectExpr(
        "label", "struct(_draw, example_id) AS _last_held_out"
    )
    return hashed_df.join(broadcast(cutoffs), "label", "left").selectExpr(
        *examples.columns,
        "IF(struct(_draw, example_id) <= _last_held_out, 'test', 'train') AS split",
    )


def compute_class_balance(
    examples: DataFrame, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Return each label's example count, share, training example count and class weight."""
    counts = aggregate_by(examples, ["label"], examples="count(*)")
    counts = extend(
        counts, train_examples=f"examples - {_test_size_expr('examples', test_percent)}"
    )
    return counts.selectExpr(
        "label",
        "examples",
        "double(bround(CAST(examples AS decimal(18, 0)) / CAST(sum(examples) OVER () AS decimal(18, 0)), 3)) AS share",
        "train_examples",
        "IF(label = 0, 1D, try_divide(sum(IF(label = 0, train_examples, 0)) OVER (), train_examples)) AS class_weight",
    )


def fit_location_dictionary(export: DataFrame) -> DataFrame:
    """Assign a zero-based code to each distinct raw location, in code point order."""
    locations = aggregate_by(
        export.filter("location IS NOT NULL"), ["location"], examples="count(*)"
    )
    ranked_df = materialize_with_running_aggregates(
        locations, [], ["location"], sums={"place": "1"}
    )
    return ranked_df.selectExpr("location", "int(place - 1) AS code", "examples")


def with_location_codes(
    df: DataFrame, dictionary: DataFrame, split_points: SplitPoints
) -> DataFrame:
    """Add ``location_code``, null if not in the dictionary. ``split_points`` identifies the hot locations to salt."""
    return salted_left_join(
        df, dictionary.selectExpr("location", "code AS location_code"), split_points
    )
