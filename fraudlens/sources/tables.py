"""Batch and streaming readers for the input tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.schemas import RECORD_ID_COLUMNS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, including duplicates."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, predicate: str = "true"
) -> DataFrame:
    """Read a table with at-least-once delivery and deduplicate it by record ID.

    ``predicate`` is applied first so that it is pushed down to the scan. Each task drops duplicates before the shuffle,
    so a heavily duplicated record does not become a hot key.
    """
    return (
        read_table(spark, data_dir, name)
        .filter(predicate)
        .dropDuplicates([RECORD_ID_COLUMNS[name]])
    )


def read_stream(
    spark: SparkSession,
    path: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the named table's files from ``path`` and its subdirectories."""
    return spark.readStream.load(
        path, file_format, TABLE_SCHEMAS[name], recursiveFileLookup=True, **options
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work. Large scans are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df
