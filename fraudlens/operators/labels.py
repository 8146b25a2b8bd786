"""Ground-truth labels from investigators, which arrive late and may be revised or conflict with each other."""

from pyspark.sql import DataFrame

from fraudlens.frames import extend
from fraudlens.operators.ordered import get_latest_records

IS_VALID_LABEL = "label IN (0, 1)"
# The latest label takes precedence, with ties broken in favour of fraud.
LABEL_ORDER = ("confirmed_at", "label")


def get_latest_labels(ground_truth: DataFrame) -> DataFrame:
    """Return the latest valid label for each labelled capture."""
    return get_latest_records(
        ground_truth.filter(IS_VALID_LABEL), ["inference_id"], LABEL_ORDER
    )


def attach_labels(captures: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to deduplicated captures and add ``state``. Unlabelled captures are pending, never non-fraud."""
    return extend(
        captures.join(labels, "inference_id", "left"),
        state="IF(label IS NULL, 'pending', 'confirmed')",
    )
