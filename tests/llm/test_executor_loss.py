"""Check on a synthetic corpus that losing all shuffle files or changing the partition count does not affect results."""

import random

import pytest

from fraudlens.llm import jobs
from fraudlens.llm.tables import TABLE_SCHEMAS
from tests.llm.support import make_random_text
from tests.support import (
    assert_same_rows,
    make_df,
    simulate_executor_loss,
    collect_rows,
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [make_random_text(rng, 80, vocabulary=200) for _ in range(30)]
    texts += [f"{text}\nmore" for text in texts[:10]] + [texts[0]] * 20
    tables = {
        "documents": [
            (n, text, "en", "abc"[n % 3], len(text)) for n, text in enumerate(texts)
        ],
        "conversations": [
            (n % 4, n, ("user", "assistant")[n // 4 % 2], text)
            for n, text in enumerate(texts)
        ],
    }
    for name, rows in tables.items():
        make_df(spark, TABLE_SCHEMAS[name], rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    vectors = [(n, [rng.choice((-0.5, 0.5)) for _ in range(4)]) for n in range(120)]
    make_df(spark, "vec_id long, embedding array<float>", vectors).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.jaccard_components,
        jobs.deduplicated_lines,
        jobs.backoff_scores,
        jobs.source_mix,
        jobs.nearest_vectors,
        jobs.formatted_conversations,
    ],
)
def test_results_are_stable_after_executor_loss_and_partition_count_change(
    spark, corpus, setting, job
):
    result_df = job(spark, corpus)
    expected = collect_rows(result_df)
    assert expected
    simulate_executor_loss(spark)
    assert_same_rows(collect_rows(result_df), expected)
    setting("spark.sql.shuffle.partitions", 3)
    assert_same_rows(collect_rows(result_df.select("*")), expected)
