"""Read the tables in a corpus directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<name>.parquet``, widening narrower numeric types."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
