"""Storage for monitoring baselines. After retraining, point the monitors at the new baseline's directory."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import run_concurrently
from fraudlens.operators import baseline
from fraudlens.schemas import NUMERIC_FIELDS
from fraudlens.sources.reports import read_result, replace_table

# profile: statistics and the completeness, type and range constraints. categories: distributions and value sets of text
# features. histograms and quantiles: distributions of numeric features.
PARTS = {
    "profile": baseline.profile,
    "categories": baseline.categories,
    "histograms": baseline.histograms,
    "quantiles": partial(
        baseline.approximate_quantiles,
        steps=500,
        fields=(*NUMERIC_FIELDS, "event_created_at_ts"),
    ),
}


@dataclass(frozen=True)
class BaselineStore:
    """A monitoring baseline, stored as one table per entry in :data:`PARTS`."""

    path: str

    def write(self, training_df: DataFrame, *parts: str) -> list[DataFrame]:
        """Compute and write the given parts (all by default) from raw training rows, and return the stored tables."""

        def write_part(part: str) -> DataFrame:
            return replace_table(PARTS[part](training_df), f"{self.path}/{part}")

        return run_concurrently(
            training_df.sparkSession,
            *(partial(write_part, part) for part in parts or PARTS),
        )

    def read(self, spark: SparkSession, part: str) -> DataFrame:
        return read_result(spark, f"{self.path}/{part}")
