"""Extract alarms from monitor reports and group them into incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudlens.frames import extend, aggregate_by
from fraudlens.functions.clock import period_start_timestamp


def extract_alarms(
    report: DataFrame,
    monitor: str,
    period_column: str,
    period_micros: int,
    subject_columns: Sequence[str] = (),
    alarm: str = "alarm",
) -> DataFrame:
    """Return the report's periods where ``alarm`` is true, in the schema shared by all monitors."""
    start_expr = period_start_timestamp(
        period_column, dict(report.dtypes)[period_column]
    )
    return report.filter(alarm).selectExpr(
        f"'{monitor}' AS monitor",
        f"concat_ws('/', {', '.join(f'string({column})' for column in subject_columns) or repr('')}) AS subject",
        f"{start_expr} AS period_start",
        f"timestamp_micros(unix_micros({start_expr}) + {period_micros}L) AS period_end",
        f"{'confirmed' if 'confirmed' in report.columns else 'boolean(NULL)'} AS confirmed",
    )


def group_alarms_into_incidents(alarms: DataFrame) -> DataFrame:
    """Merge consecutive alarm periods with the same monitor and subject into one incident (gaps and islands).

    A subject has at most one row per hour regardless of traffic, so each window partition fits in a single task.
    """
    row_number = (
        "row_number() OVER (PARTITION BY monitor, subject ORDER BY period_start)"
    )
    run_id = f"unix_micros(period_start) - {row_number} * (unix_micros(period_end) - unix_micros(period_start))"
    return aggregate_by(
        extend(alarms, run=run_id),
        ["monitor", "subject", "run"],
        started_at="min(period_start)",
        ended_at="max(period_end)",
        periods="count(*)",
        confirmed="bool_or(confirmed)",
    ).drop("run")
