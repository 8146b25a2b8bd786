"""Label-free retraining triggers, based on sustained concurrent drift signals or on model age."""

from pyspark.sql import DataFrame

from fraudlens.frames import aggregate_by
from fraudlens.functions.clock import (
    DAY,
    FIRST_MONDAY,
    epoch_day_to_date,
    floor_div,
    period_index,
)
from fraudlens.operators.series import DenseSeries


def compute_retrain_decisions(
    rates: DataFrame,
    top_features: DataFrame,
    psi_df: DataFrame,
    deployments: DataFrame,
    max_drift_weeks: int = 2,
    max_age_days: int = 90,
) -> DataFrame:
    """Combine weekly flag rates, top features and population stability indices into a weekly retraining decision.

    The decision is ``drift`` once at least two signals have been active for more than ``max_drift_weeks`` in a row,
    ``calendar`` if no model was first deployed in the ``max_age_days`` before the week's end, and otherwise ``keep``.
    """
    psi_signals = aggregate_by(
        psi_df, ["week_start"], psi_signal="count_if(status = 'alert') >= 2"
    )
    signals = (
        rates.join(top_features, "week_start")
        .join(psi_signals, "week_start")
        .selectExpr(
            f"{_week_no('unix_date(week_start)')} AS period",
            "status IN ('low', 'high') AS rate_signal",
            "changed AS rank_signal",
            "psi_signal",
        )
    )
    drift_runs = DenseSeries(signals).with_run_length(
        "int(rate_signal) + int(rank_signal) + int(psi_signal) >= 2"
    )

    releases = aggregate_by(
        deployments, ["model_version"], day=period_index("min(deployed_at)", DAY)
    )
    weeks_expr = f"sequence({_week_no('day')}, {_week_no(f'day + {max_age_days}')})"
    release_weeks = releases.selectExpr("day", f"explode({weeks_expr}) AS period")
    freshness_df = aggregate_by(
        release_weeks,
        ["period"],
        fresh=f"bool_or({_week_start_day('period + 1')} - day <= {max_age_days})",
    )
    return (
        drift_runs.filter("rate_signal IS NOT NULL")
        .join(freshness_df, "period", "left")
        .selectExpr(
            f"{epoch_day_to_date(_week_start_day('period'))} AS week_start",
            "rate_signal",
            "rank_signal",
            "psi_signal",
            "int(run_length) AS run_weeks",
            f"CASE WHEN run_length > {max_drift_weeks} THEN 'drift' WHEN fresh THEN 'keep' ELSE 'calendar' END AS decision",
        )
    )


def _week_no(epoch_day: str) -> str:
    return floor_div(f"({epoch_day} - {FIRST_MONDAY // DAY})", 7)


def _week_start_day(week_no: str) -> str:
    return f"(({week_no}) * 7 + {FIRST_MONDAY // DAY})"
