"""Queries that run the operators with production settings on a data directory's standard tables.

The tables are ``documents``, ``embeddings`` and ``labels``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from meterlake.llm.chunk_dedup import remove_repeated_passages
from meterlake.llm.embedding_dedup import find_embedding_duplicates
from meterlake.llm.jaccard_join import find_similar_groups
from meterlake.llm.kd_search import top_inner_products
from meterlake.llm.line_dedup import remove_boilerplate
from meterlake.llm.mixing import mix_sources
from meterlake.llm.packing import pack_documents, sequence_pieces
from meterlake.llm.pseudonyms import COUNT_COLUMNS, pseudonymise
from meterlake.llm.shingles import Similarity
from meterlake.llm.tasks import repartition_to_cores
from meterlake.llm.token_counts import count_tokens
from meterlake.llm.toxicity import ToxicityModel, score_toxicity, train_on_labels
from meterlake.sources.files import read_parquet

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

KEY_SETTING = "spark.meterlake.pseudonyms.secret"
# For demos only. This key is public, so anyone can reverse the pseudonyms generated with it.
EXAMPLE_KEY = "an example key that protects nothing"


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from every document."""
    cleaned = remove_boilerplate(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours by inner product for every hundredth vector, excluding itself."""
    vectors = table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.where(col("vec_id") % 100 == 0), vectors)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at cosine similarity >= 0.9."""
    return find_embedding_duplicates(table(spark, data_dir, "embeddings"))


def repeat_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_bytes", "removed_spans")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = repartition_to_cores(table(spark, data_dir, "documents"))
    return sequence_pieces(pack_documents(docs, TRAINING_TOKENIZER)).drop("token_ids")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII in every document, using the key from the Spark session config."""
    key = spark.conf.get(KEY_SETTING, EXAMPLE_KEY)
    if key == EXAMPLE_KEY:
        warnings.warn(
            f"anyone can undo these pseudonyms until {KEY_SETTING} is set", stacklevel=2
        )
    pseudonymised = pseudonymise(table(spark, data_dir, "documents"), key.encode())
    return pseudonymised.select("doc_id", "text", "n_replaced", *COUNT_COLUMNS)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return find_similar_groups(
        table(spark, data_dir, "documents"), Similarity(words=3, threshold=0.9)
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture, targeting 95% of the entropy of uniform source weights."""
    docs = repartition_to_cores(table(spark, data_dir, "documents"))
    return mix_sources(count_tokens(docs, TRAINING_TOKENIZER))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    token_counts = count_tokens(
        repartition_to_cores(table(spark, data_dir, "documents")), COUNTING_TOKENIZER
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% holdout set."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels outside the holdout set."""
    labels = table(docs.sparkSession, data_dir, "labels")
    return train_on_labels(docs.where(~is_held_out()), labels.where(~is_held_out()))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet")
