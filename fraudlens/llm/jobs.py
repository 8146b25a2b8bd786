"""Jobs that each apply one operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fraudlens.llm import (
    bpe,
    chat,
    fingerprints,
    jaccard,
    language_model,
    line_dedup,
    mixing,
    token_counts,
    top_k,
    toxicity,
)
from fraudlens.llm.dataflow import checkpoint_to_scratch
from fraudlens.llm.tables import read_table

# Hold out 25% of the documents from training so that they can be used to evaluate accuracy.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0


def encode_documents(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode each document as BPE token ids."""
    docs_df = read_table(spark, data_dir, "documents")
    return bpe.encode(docs_df, bpe.load_tokenizer(tokenizer)).select(
        "doc_id", "token_ids"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums for comparing tokenizations.

    ``ids_sha256`` hashes the comma-separated decimal token ids, and ``decoded_sha256`` hashes the decoded UTF-8 text.
    """
    decoded_df = bpe.decode(
        encode_documents(spark, data_dir, tokenizer=tokenizer),
        bpe.load_tokenizer(tokenizer),
    )
    return decoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def greedy_token_counts(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Count greedy longest-match tokens per document, to estimate corpus size without encoding it."""
    docs_df = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs_df, token_counts.load_counter(vocabulary)
    ).select("doc_id", "n_tokens")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint, which is independent of paragraph order."""
    docs_df = fingerprints.with_fingerprint(read_table(spark, data_dir, "documents"))
    return docs_df.select(
        "doc_id", fingerprints.to_hex(docs_df.fingerprint).alias("fingerprint")
    )


def jaccard_components(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest id."""
    return jaccard.similarity_classes(
        read_table(spark, data_dir, "documents"), shingle_words, threshold, count_links
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    min_lines: int = line_dedup.MIN_LINES,
    min_words: int = line_dedup.MIN_WORDS,
) -> DataFrame:
    """Remove from each document any long runs of lines that appear earlier in the corpus."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_runs(docs_df, min_lines, min_words)


def backoff_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    order: int = language_model.ORDER,
    backoff: float = language_model.BACKOFF,
) -> DataFrame:
    """Score documents with a leave-one-out n-gram model. Perplexity is high for noisy text and low for duplicates."""
    return language_model.score_leave_one_out(
        read_table(spark, data_dir, "documents"), order, backoff
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = toxicity.THRESHOLD,
    max_examples: int = toxicity.ToxicityConfig.max_examples,
) -> DataFrame:
    """Train the toxicity classifier on labels outside the holdout set, then score all documents."""
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    model = toxicity.train(
        docs_df,
        labels_df.filter(f"NOT ({HOLDOUT_CONDITION})"),
        toxicity.ToxicityConfig(max_examples=max_examples),
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return toxicity.score(docs_df, model).select(
        "doc_id", expr(HOLDOUT_CONDITION).alias("held_out"), "score", predicted
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: float = MIX_BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the number of words sampled per document, with source weights of 5, 2 and 1 assigned round-robin."""
    docs_df = read_table(spark, data_dir, "documents")
    sizes_df = checkpoint_to_scratch(
        docs_df.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    mixed_df = mixing.mix_sources(
        sizes_df,
        mixing.round_robin_weights(SOURCE_WEIGHTS),
        budget,
        max_epochs,
        col("size"),
        seed,
    )
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each embedding whose id is divisible by ``query_every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", top_k.quantize(embeddings_df.embedding).alias("vector")
    )
    return top_k.top_inner_products(
        vectors_df.filter(vectors_df.vec_id % query_every == 0), vectors_df, k
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans used to compute the loss."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))
