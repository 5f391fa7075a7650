"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard tables,
and processes the full output of the previous stage. All but the last return the columns of ``docs``.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, when

from meterlake import build_session
from meterlake.llm.columns import PassthroughColumns
from meterlake.llm.jaccard_join import drop_near_duplicates
from meterlake.llm.line_dedup import remove_boilerplate
from meterlake.llm.mixing import MixingConfig, get_sampled_documents, mix_sources
from meterlake.llm.packing import pack_documents, sequence_pieces
from meterlake.llm.queries import TRAINING_TOKENIZER, table, toxicity_model
from meterlake.llm.shingles import Similarity
from meterlake.llm.tasks import repartition_to_cores
from meterlake.llm.token_counts import count_tokens
from meterlake.sources.scratch import ScratchTables

NEAR_DUPLICATES = Similarity(words=5, threshold=0.8)

# Mixing follows deduplication, so downsample large sources instead of repeating documents.
MIXING = MixingConfig(budget=0.8, target_entropy=0.95, max_epochs=1.0)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on confirmed toxic documents. Keep null and empty texts."""
    return docs.where(toxicity_model(docs, sf_dir).score(spark) < 0.5)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines shared by many sources only in their first document, and update ``n_chars``.

    Documents left blank by the removal are dropped. Those that were already null or blank are kept.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source", "n_chars")
    cleaned = remove_boilerplate(passthrough.rows, keep_first=True)
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(char_length("text"))
    filtered = cleaned.where(is_unchanged | col("text").rlike(r"\S"))
    return passthrough.restore(filtered.withColumn("n_chars", n_chars))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per group and rows without words or an id."""
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources by token share and interleave them. Drop null and empty texts."""
    token_counts = count_tokens(repartition_to_cores(docs), TRAINING_TOKENIZER)
    return get_sampled_documents(docs, mix_sources(token_counts, MIXING))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences. Return one row per piece, with its token ids."""
    return sequence_pieces(
        pack_documents(repartition_to_cores(docs), TRAINING_TOKENIZER)
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    doesn't recompute earlier stages. It is deleted once the next stage's output is written.
    """
    docs = table(spark, sf_dir, "documents")
    with ScratchTables() as scratch:
        previous_outputs: list[DataFrame] = []
        for _, stage in PIPELINE_STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.drop(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the pieces of the packed sequences"
    )
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
