"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from fraudlens.frames import extend, aggregate_by
from fraudlens.llm.arrays import iter_chunk_slices
from fraudlens.session import session_settings, register_module_by_value
from fraudlens.sources.files import create_scratch_dir

register_module_by_value(__name__)

ARROW_BATCH_BYTES = 8 << 20
NUM_SALTS = 64

# A row can be several megabytes. Small row groups, size-checked after every row, limit reader and writer memory use.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so that it survives executor loss.

    Upstream shuffle files are no longer needed after the write and are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the byte size of the Arrow batches that the session sends to Python workers. Does not affect results."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def with_text_kernel_column(
    docs_df: DataFrame,
    name: str,
    data_type: str,
    kernel: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Add or replace a column by applying ``kernel`` to chunks of ``text``. Other columns stay in the JVM."""
    limit_arrow_batches(docs_df.sparkSession)

    @arrow_udf(data_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return docs_df.withColumn(name, apply_kernel(sanitize_text()))


def flatten_struct(rows: DataFrame, struct_col: str, /, **changes: Column) -> DataFrame:
    """Select only a struct's fields as top-level columns, adding or replacing those given in ``changes``."""
    field_names = (
        name.lower() if name.lower() in changes else name
        for name in rows.schema[struct_col].dataType.names
    )
    columns = {name: col(struct_col)[name] for name in field_names} | changes
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, having: str, **totals: str
) -> DataFrame:
    """Add the group aggregates in ``totals`` to each row, keeping groups that satisfy ``having``. Reads input twice.

    A window would send each group to a single task. To avoid that skew, the totals are pre-aggregated and joined back
    on the keys and a salt hashed from ``salt_by``, replicated only to salts present in the group. Keys must be non-null.
    """
    salted_df = extend(rows, _salt=f"int(pmod(xxhash64({salt_by}), {NUM_SALTS}))")
    totals_df = aggregate_by(
        salted_df, keys, _salts="bit_or(shiftleft(1L, _salt))", **totals
    ).filter(having)
    replicated_df = totals_df.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS _salt"
    ).filter("bit_get(_salts, _salt) = 1")
    return salted_df.join(replicated_df.drop("_salts"), [*keys, "_salt"]).drop("_salt")
