"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm.tables import TABLE_SCHEMAS
from tests.support import assert_same_rows, make_df, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's they're we've I'm you'll he'd 'S ''s x 's\n's'",
    "two  spaces   three  nbsp  em \n end  ",
    "naïve café Ελληνικά русский 中文字符 🙂🙂 é́ ٣٤ ½ \U0001e5d0 \U000323b0",
    "<|endoftext|>",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>'s <|endoftext",
    "|> 1234567890 3.14 \x00\x1c\x1f\x85﻿�",
    "same",
    "same",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def add_decoy_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns containing their own names, to detect collisions with an operator's internal columns."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in collect_rows(df.select("doc_id", column).orderBy("doc_id"))
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_random_text(
    rng: random.Random, n_words: int, vocabulary: int = 100_000
) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(collect_rows(result_df), pa.table(conn.sql(sql)).to_pylist())
