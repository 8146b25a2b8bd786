"""Result tables that are overwritten on rerun, either in full or by period."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import materialize
from fraudlens.functions.clock import TimeRange, in_time_range, period_start_timestamp
from fraudlens.sources.versions import TableVersions


def get_current_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version of a result table."""
    current_paths = TableVersions(spark, path).current()
    if not current_paths:
        raise FileNotFoundError(f"No run has completed a table at {path}")
    return current_paths[0]


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a result table."""
    return spark.read.parquet(get_current_path(spark, path))


def replace_table(
    rows: DataFrame, path: str, partition: str | None = None
) -> DataFrame:
    """Overwrite the table with ``rows`` and read it back. The ``partition`` column, if any, comes last in the result."""
    spark = rows.sparkSession
    version_path = TableVersions(spark, path).add(
        lambda output_dir: rows.write.parquet(output_dir, partitionBy=partition)
    )
    return spark.read.schema(rows.schema).parquet(version_path)


def overwrite_text(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files, replacing any previous output.

    Backslashes and line breaks are escaped to prevent newline injection.
    """
    escape_expr = r"replace(replace(replace(line, chr(92), r'\\'), chr(10), r'\n'), chr(13), r'\r')"
    TableVersions(lines_df.sparkSession, path).add(
        lines_df.selectExpr(escape_expr).write.text
    )


def overwrite_periods(
    report_df: DataFrame, path: str, period_col: str, time_range: TimeRange
) -> DataFrame:
    """Overwrite all periods in ``time_range``, including those absent from the new report, and return the report.

    A monitoring report has only a few rows per period regardless of traffic, so the whole table is rewritten.
    """
    spark = report_df.sparkSession
    if not TableVersions(spark, path).current():
        return replace_table(report_df, path)
    report_df, in_range = materialize(report_df), in_time_range(
        period_start_timestamp(period_col, dict(report_df.dtypes)[period_col]),
        *time_range,
    )
    replace_table(
        report_df.unionByName(read_result(spark, path).filter(f"NOT ({in_range})")),
        path,
    )
    return report_df
