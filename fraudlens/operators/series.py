"""Gap filling and run lengths for time series indexed by period number."""

from pyspark.sql import DataFrame

from fraudlens.frames import extend, materialize
from fraudlens.operators.ordered import with_running_aggregates
from fraudlens.operators.skew import MAX_BLOCKS, MIN_BLOCK_ROWS, SplitPoints


class DenseSeries:
    """A gap-filled series with a row for every ``period`` from the sparse input's first to its last.

    Missing values are filled from ``defaults`` or left null.
    """

    def __init__(self, sparse_df: DataFrame, **defaults: int):
        sparse_df = materialize(sparse_df)
        min_period, max_period = sparse_df.selectExpr(
            "coalesce(min(period), 0)", "coalesce(max(period), -1)"
        ).first()
        periods_df = sparse_df.sparkSession.range(min_period, max_period + 1).toDF(
            "period"
        )
        block_size = max(MIN_BLOCK_ROWS, (max_period - min_period) // MAX_BLOCKS + 1)
        points = [
            {"period": period}
            for period in range(min_period + block_size, max_period, block_size)
        ]

        self.sparse = sparse_df
        self.first = min_period
        self.cuts = SplitPoints((), ("period",), "struct<period:bigint>", points)
        self.rows = periods_df.join(sparse_df, "period", "left").fillna(defaults)

    def with_run_length(self, condition: str) -> DataFrame:
        """Add ``run_length``: the number of consecutive periods, ending at this row, in which ``condition`` is true."""
        df = with_running_aggregates(
            self.rows,
            self.cuts,
            maxima={"run_length": f"IF({condition}, NULL, period)"},
        )
        return extend(df, run_length=f"period - coalesce(run_length, {self.first - 1})")
