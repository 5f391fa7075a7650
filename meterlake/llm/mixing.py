"""Temperature-based sampling of corpus sources into an ordered training mix with a token budget."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from meterlake.llm.columns import PassthroughColumns
from meterlake.operators.lookup import Lookup, join_null_safe
from meterlake.operators.ordered import add_running_totals
from meterlake.sources.scratch import materialize_as_table

BISECTION_STEPS = 60
SAMPLE_COLUMNS = ("epoch", "block", "token_offset", "position", "weight", "exponent")


@dataclass(frozen=True)
class MixingConfig:
    """Settings and constraints for mixing sources.

    A source's weight is its token share raised to an exponent, then normalised: 1 preserves the
    original proportions and 0 gives uniform weights. The highest exponent whose weights reach
    ``target_entropy``, a fraction of the uniform entropy, is used. If that would repeat a source
    for more than ``max_epochs``, the lowest exponent that respects the limit is used instead.

    ``budget`` is the size of the mixture, as a multiple of the corpus token count.
    """

    budget: float = 1.0
    target_entropy: float = 0.95
    max_epochs: float = 4.0
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive, and can't exceed max_epochs")
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "need a target_entropy from 0 to 1, and a positive block size"
            )

    def exponent(self, sizes: np.ndarray, counts: np.ndarray) -> float:
        """Compute the exponent for a corpus with ``counts[i]`` sources of ``sizes[i]`` tokens."""
        shares = sizes / (sizes @ counts)

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ counts)

        def meets_target_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ counts
            )
            return entropy >= self.target_entropy * math.log(counts.sum()) - 1e-12

        def exceeds_max_epochs(exponent: float) -> bool:
            return (
                self.budget * (compute_weights(exponent) / shares).max()
                > self.max_epochs
            )

        return max(
            _bisect_max_exponent(meets_target_entropy),
            _bisect_max_exponent(exceeds_max_epochs),
        )


def mix_sources(docs: DataFrame, config: MixingConfig = MixingConfig()) -> DataFrame:
    """Sample documents by ``source`` and ``n_tokens``, returning one row per sample.

    Each source's documents are hashed into blocks of about ``block_tokens``. Every ``epoch`` reads
    the blocks, and the documents within them, in a new seeded order until the source's token budget
    is reached, to within half a document. Sampling is therefore without replacement within each
    epoch of a source. The result is deterministic for a given seed and input.

    Output columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``block``, ``token_offset``
    (within the source's stream), the source's ``weight``, ``exponent`` and ``position`` (0 to 1).
    Sorting by ``position`` interleaves the sources so that any contiguous range of the mixture
    follows the source weights.

    Null is treated as a separate source. Documents with null or zero ``n_tokens``, such as empty
    texts, are never sampled, and long documents are never truncated. Rows with the same id
    (including null) and source count as one document. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    doc_sizes = docs.groupBy("doc_id", "source").agg(
        F.sum("n_tokens").cast("long").alias("n_tokens")
    )
    doc_sizes = materialize_as_table(doc_sizes.where(col("n_tokens") > 0))
    source_lookup = Lookup.of(source_weights(doc_sizes, config))
    seed = lit(config.seed)

    block_count = ceil(col("source_tokens") / config.block_tokens)
    doc_blocks = source_lookup.attach(doc_sizes, ["source"]).withColumn(
        "block", pmod(xxhash64(seed, "doc_id"), block_count)
    )
    blocks = doc_blocks.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("tokens"),
        F.max(ceil(col("source_budget") / col("source_tokens")))
        .cast("int")
        .alias("epochs"),
    )
    sort_key = struct(
        "epoch", xxhash64(seed, "source", "epoch", "block").alias("lot"), "block"
    )
    epoch_blocks = blocks.withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    epoch_blocks = add_running_totals(
        epoch_blocks.withColumn("value", sort_key), ["source"], ["tokens"]
    ).select(
        "source",
        "block",
        "epoch",
        (col("running_tokens") - col("tokens")).alias("before"),
    )

    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        xxhash64(seed, "epoch", "doc_id"), "doc_id"
    )
    offset = col("before") + F.sum("n_tokens").over(block_window) - col("n_tokens")
    midpoint = col("token_offset") + col("n_tokens") / 2
    return (
        join_null_safe(doc_blocks, epoch_blocks, ["source", "block"])
        .withColumn("token_offset", offset)
        .withColumn("position", midpoint / col("source_budget"))
        .where(col("position") < 1)
        .select("doc_id", "source", "n_tokens", *SAMPLE_COLUMNS)
    )


def get_sampled_documents(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the documents in a mixture, with one row for each time a document was sampled.

    Each partition is sorted by mixture position, so any contiguous range within it follows the
    source weights. A global sort would shuffle all the text a second time.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "source")
    join_keys = ["doc_id", "source"]
    # The sort-merge join's shuffle mixes sources that are stored in separate partitions.
    sampled_docs = join_null_safe(
        passthrough.rows,
        samples.select(*join_keys, "position").hint("merge"),
        join_keys,
    )
    return passthrough.restore(sampled_docs.sortWithinPartitions("position", "doc_id"))


def source_weights(doc_sizes: DataFrame, config: MixingConfig) -> DataFrame:
    """Return ``source_tokens``, ``weight``, ``source_budget`` and ``exponent`` for each source."""
    totals = doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    # Safe to collect for any number of sources: n tokens allow at most sqrt(2n) distinct sizes.
    size_histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = config.exponent(sizes, counts) if len(sizes) else 1.0
    weight = F.pow("source_tokens", lit(exponent)) / float(sizes**exponent @ counts)
    budget = weight * float(config.budget * (sizes @ counts))
    columns = {"weight": weight, "source_budget": budget, "exponent": lit(exponent)}
    return totals.withColumns(columns)


def _bisect_max_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the highest exponent in [0, 1] that satisfies ``predicate``, or 0 if none does.

    The predicate must be monotonic: true up to some exponent and false above it.
    """
    low, high = 0.0, 1.0
    if predicate(high):
        return high
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (mid, high) if predicate(mid) else (low, mid)
    return low
