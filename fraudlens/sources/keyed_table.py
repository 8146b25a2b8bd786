"""A plain Parquet table that holds the latest row per key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.ordered import get_latest_records
from fraudlens.sources.versions import CHANGES, SNAPSHOT, TableVersions


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read upsert table that keeps the latest row per key, as determined by ``order``.

    Upserts are idempotent and can be applied in any order. Each is written as a separate delta, so write cost scales
    with the batch size rather than the table size. Every ``compact_every`` upserts, the whole table is compacted
    into a new snapshot.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    compact_every: int = 32

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``: insert new keys, and update existing keys where the incoming row is newer."""
        spark = updates_df.sparkSession
        versions = TableVersions(spark, self.path)
        current_paths = versions.current()
        should_compact = not current_paths or len(current_paths) >= self.compact_every
        existing_df = spark.read.schema(self.schema).parquet(
            *(current_paths if should_compact else [])
        )
        merged_df = get_latest_records(
            existing_df.unionByName(updates_df.selectExpr(*existing_df.columns)),
            self.keys,
            self.order,
        )
        versions.add(merged_df.write.parquet, SNAPSHOT if should_compact else CHANGES)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        current_paths = TableVersions(spark, self.path).current()
        df = spark.read.schema(self.schema).parquet(*current_paths)
        return (
            get_latest_records(df, self.keys, self.order)
            if len(current_paths) > 1
            else df
        )
