"""Corpus preparation pipeline: toxicity filtering, line deduplication, near-duplicate removal, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. All stages except the last preserve the columns of ``docs``, including any extra ones. See each
operator for how it handles null, empty and very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from fraudlens.llm import bpe, jaccard, jobs, line_dedup, mixing, toxicity
from fraudlens.llm.dataflow import checkpoint_to_scratch, flatten_struct
from fraudlens.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the corpus labels.

    If the model learns no toxicity features, for example because there are no labels, all documents are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(
        f"NOT ({jobs.HOLDOUT_CONDITION})"
    )
    model = toxicity.train(read_table(spark, sf_dir, "documents"), labels)
    if not len(model.buckets):
        return docs
    return (
        toxicity.score(_select_with_original_row(docs, "text"), model)
        .filter(col("score") < toxicity.THRESHOLD)
        .select("original.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines. Modified documents get an updated ``n_chars`` and are dropped if left blank."""
    deduped_df = line_dedup.delete_repeated_runs(
        _select_with_original_row(docs, "doc_id", "text", moved="text")
    )
    is_unchanged = col("n_deleted_lines") == 0
    n_chars = when(is_unchanged, col("original.n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return flatten_struct(filtered_df, "original", text=col("text"), n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their ``doc_id``."""
    weights = mixing.round_robin_weights(jobs.SOURCE_WEIGHTS)
    word_count = mixing.word_count("original.text")
    mixed_df = mixing.mix_sources(
        _select_with_original_row(docs, "doc_id", "source"),
        weights,
        jobs.MIX_BUDGET,
        jobs.MAX_EPOCHS,
        word_count,
    )
    return mixing.explode_copies(mixed_df).select("original.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ID, language, source, token count and ``token_ids``.

    ``lossless`` indicates whether decoding the tokens reproduces the text. It should be false only for malformed UTF-8.
    """
    tokenizer = bpe.load_tokenizer()
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    n_tokens = "bigint(size(token_ids)) AS n_tokens"
    lossless = "decoded = coalesce(text, '') AS lossless"
    return decoded_df.selectExpr(
        "doc_id", "lang", "source", n_tokens, "token_ids", lossless
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir))
    return docs


def _select_with_original_row(
    docs: DataFrame, *columns: str, moved: str | None = None
) -> DataFrame:
    """Select ``columns`` and nest the full row in an ``original`` struct to avoid name collisions with operator output.

    The ``moved`` column is set to null in the struct so that it is not shuffled twice.
    """
    original = (
        struct("*").withField(moved, lit(None).cast("string")) if moved else struct("*")
    )
    return docs.select(*columns, original.alias("original"))
