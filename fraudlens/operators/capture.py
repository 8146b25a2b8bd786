"""Sampling and retention periods for captured scoring traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame

from fraudlens.functions.literals import double_literal
from fraudlens.functions.numbers import uniform

RETENTION_PERIODS = {
    "inference_log": timedelta(days=90),
    "transactions": timedelta(hours=24),
    "demographic_changes": timedelta(hours=24),
    "alert_queue": timedelta(hours=24),
    "dead_letters": timedelta(days=14),
}


def sample(df: DataFrame, key: str, percent: float = 100) -> DataFrame:
    """Deterministically sample a percentage of rows by hashing ``key``.

    Retries select the same rows, and a higher percentage selects a superset.
    """
    if not 0 <= percent <= 100:
        raise ValueError(
            f"The percentage to capture must be from 0 to 100, not {percent}"
        )
    return df.filter(f"{uniform(key, 0, 'capture')} < {double_literal(percent / 100)}")
