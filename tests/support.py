"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fraudlens.schemas import FEATURES, TABLE_SCHEMAS

START = datetime(2025, 5, 1, tzinfo=UTC)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a table name or a DDL string; omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def make_feature_df(spark: SparkSession, features: np.ndarray) -> DataFrame:
    """Convert a feature matrix to a DataFrame with ``id`` and ``features`` columns, mapping NaN to null."""
    rows = [
        {
            name: None if math.isnan(value) else value
            for name, value in zip(FEATURES, row)
        }
        for row in features.tolist()
    ]
    return make_df(
        spark,
        f"id int, features struct<{', '.join(f'{name}: float' for name in FEATURES)}>",
        enumerate(rows),
    )


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def land(
    spark: SparkSession,
    source_dir: Path | str,
    schema: str,
    rows: Iterable[dict | tuple],
) -> str:
    """Append one Parquet file to a streaming source directory."""
    make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
        str(source_dir)
    )
    return str(source_dir)


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


@cache
def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""

    def strip_timezones(row: dict) -> dict:
        return {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }

    def sort_key(row: dict) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value)
            for value in row.values()
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sorted(map(strip_timezones, actual), key=sort_key)
    expected = sorted(map(strip_timezones, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(collect_rows(result), run_sql(data_dir, sql).to_pylist())


def simulate_executor_loss(spark: SparkSession) -> None:
    """Remove all cached blocks and unregister all shuffle outputs."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    for rdd_id in list(context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    context = spark.sparkContext._jsc.sc()
    record_counts = []

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield record_counts
    record_counts += [
        stage.shuffleWriteRecords()
        for stage in takewhile(
            lambda s: s.stageId() > last_stage_id, iter_stages_newest_first()
        )
    ]
