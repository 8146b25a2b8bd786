"""Helpers for building DataFrames from SQL expressions and for caching and checkpointing intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fraudlens.session import ensure_shared_dir


def extend(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_expensive_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown normally moves a filter below the projection and inlines the column's expression at every
    reference. Emitting the columns through a generator blocks that pushdown.
    """
    temp_names = {name: f"_once_{name}" for name in columns}
    projected_df = rows.selectExpr(
        "*",
        *(f"{columns[name]} AS {temp_name}" for name, temp_name in temp_names.items()),
    )
    fields = ", ".join(
        f"{temp_name} AS {name}" for name, temp_name in temp_names.items()
    )
    return projected_df.selectExpr(
        f"* EXCEPT ({', '.join(temp_names.values())})",
        f"inline(array(struct({fields})))",
    )


def aggregate_by(rows: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by the key expressions and compute the named aggregates."""
    aggregates = [expr(f"{sql} AS `{name}`") for name, sql in measures.items()]
    return rows.groupBy(*map(expr, keys)).agg(*aggregates)


def melt(
    rows: DataFrame,
    id_columns: Iterable[str],
    var_name: str,
    cases: dict[str, dict[str, str]],
) -> DataFrame:
    """Unpivot each row into one row per case, with the case name in ``var_name`` and its expressions as columns."""
    structs = (
        f"struct('{case}' AS {var_name}, "
        + ", ".join(f"{sql} AS {column}" for column, sql in columns.items())
        + ")"
        for case, columns in cases.items()
    )
    return rows.selectExpr(*id_columns, f"inline(array({', '.join(structs)}))")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that the result survives executor loss."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but populate the cache eagerly so that concurrent actions do not each compute the rows."""
    with cached(rows):
        rows.count()
        yield rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs can use otherwise idle cores."""

    def run_action(action: Callable[[], object]) -> object:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    return [future.result() for future in futures]
