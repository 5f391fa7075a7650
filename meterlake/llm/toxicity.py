"""Score documents for toxicity using positive-unlabelled (PU) learning.

Moderators label toxic text but not harmless text. Treating all unlabelled text as negative would
train the model to miss the toxic examples in it, so the risk estimate is corrected for them.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    make_valid_utf8,
    shiftrightunsigned,
    when,
    xxhash64,
)

from meterlake.llm.arrays import (
    LOW_BYTE_MASKS,
    SPACE,
    RaggedArray,
    eight_byte_windows,
    find_words,
    hash_slices,
    splitmix64,
    translate,
)
from meterlake.llm.columns import PassthroughColumns
from meterlake.llm.positive_unlabelled import Examples, fit_weights, sigmoid
from meterlake.llm.tasks import (
    Columns,
    rebatch_by_bytes,
    map_batches,
    ship_library,
    slice_texts_by_bytes,
)
from meterlake.operators.lookup import Lookup
from meterlake.sources.scratch import ScratchTables

_DELIMITERS = bytes(range(SPACE)) + string.punctuation.encode()
DELIMITERS_TO_SPACES = bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))

# A word's prefix is also a feature, so rare word forms share signal with others of the same stem.
STEM_BYTES = 6

# Minimum G statistic for a feature to count as significantly more frequent in toxic text.
MIN_FEATURE_SCORE = 10.0

PREFILTER_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the words and stems used as model features."""

    hashes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter that rejects nearly all out-of-vocabulary features with a single lookup."""
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[self.hashes & (len(prefilter) - 1)] = True
        return prefilter

    def examples(self, texts: pa.Array) -> Examples:
        """Featurise texts as vocabulary presence indicators, log length and an intercept term.

        One insult makes a text of any length toxic, so features are not normalised by length.
        """
        features = text_features(texts)
        candidates = features.where(
            self._sieve[features.values & (len(self._sieve) - 1)]
        )
        indices = np.searchsorted(self.hashes[:-1], candidates.values).astype(np.int32)
        matched = RaggedArray(indices, candidates.offsets).where(
            self.hashes[indices] == candidates.values
        )
        return Examples(matched.distinct(), _dense_features(np.log1p(features.sizes)))


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with weights for each vocabulary feature, the log length and the intercept."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a score column in [0, 1], where >= 0.5 is toxic. Texts with no words score 0."""
        ship_library(spark)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in slice_texts_by_bytes(texts):
                examples = self.vocabulary.examples(texts[chunk])
                scores[chunk] = sigmoid(examples.margins(self.weights)) * (
                    examples.dense[:, 0] > 0
                )
            return pa.array(scores)

        return toxicity(make_valid_utf8(text))


ALWAYS_NEGATIVE_MODEL = ToxicityModel(
    Vocabulary(np.zeros(0, np.int64)), np.array([0, -math.inf])
)


def train_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    max_unlabelled: int = 40_000,
    max_features: int = 2_048,
) -> ToxicityModel:
    """Train on confirmed toxic documents and unlabelled ones, of which a ``prior`` share is toxic.

    Training uses a hash-based sample of at most ``max_positives`` and ``max_unlabelled`` full
    texts. Spark counts their words and stems and selects the ``max_features`` most significantly
    overrepresented in the positives. Only the feature vectors are collected for fitting in NumPy.

    Null texts are treated as empty, and a null id as a regular id. Duplicate rows count once.
    If the prior is 0 or no feature is significant, the model predicts nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    with ScratchTables() as scratch:
        positive_sample = _sample(positives, max_positives, is_positive=True)
        unlabelled_sample = _sample(unlabelled, max_unlabelled, is_positive=False)
        sample = scratch.store(positive_sample.union(unlabelled_sample))
        n_positive, n_total = sample.agg(count_if("is_positive"), count("*")).first()
        if not prior or n_positive in (0, n_total):
            return ALWAYS_NEGATIVE_MODEL
        vocabulary, lifts = _select_features(sample, n_positive / n_total, max_features)
        if not len(lifts):
            return ALWAYS_NEGATIVE_MODEL
        featurise = partial(_featurise_examples, vocabulary=vocabulary)
        features = map_batches(
            sample, featurise, "is_positive boolean, present binary, length double"
        )
        features = features.toArrow().sort_by(
            [(name, "ascending") for name in features.columns]
        )
    feature_indices = RaggedArray.of_bytes(
        features["present"].combine_chunks(), np.int32
    )
    examples = Examples(feature_indices, _dense_features(features["length"].to_numpy()))
    # Initialise each weight from the estimated toxic fraction of the texts with that feature.
    initial_weights = np.append(4 * np.minimum(prior * lifts, 1) ** 3, [0, -3])
    weights = fit_weights(
        examples, features["is_positive"].to_numpy(), prior, initial_weights
    )
    return ToxicityModel(vocabulary, weights)


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a corpus with a labelled random sample, where ``labels.toxic`` is 0 or 1.

    Documents labelled 1 are the positives, and the full corpus is the unlabelled set. Labels of 0
    are used only to estimate the prior. Null labels are ignored.
    """
    is_toxic = col("toxic").cast("int") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    toxic_ids = Lookup.of(labels.where(is_toxic).select("doc_id"))
    texts = docs.select("doc_id", "text")
    return train_toxicity(texts.join(toxic_ids.side, "doc_id", "semi"), texts, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, computed on the full text, and ``predicted``, which is 1 if score >= 0.5.

    Runs in a single scan without a shuffle. Scores depend only on the text, so duplicates get the
    same score. Null and empty texts score 0, and empty input produces an empty result.
    """
    passthrough = PassthroughColumns(docs, "text")
    scored = passthrough.rows.withColumn("score", model.score(docs.sparkSession))
    predictions = scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
    return passthrough.restore(predictions, "score", "predicted")


def text_features(texts: pa.Array) -> RaggedArray:
    """Return a word hash and a stem hash for each lowercased word of each text."""
    lowercased = RaggedArray.of_bytes(pc.utf8_lower(texts))
    data = translate(lowercased.values, DELIMITERS_TO_SPACES).copy()
    # Also split on Latin-1 symbols below U+00C0 and on typographic quotes, dashes and spaces
    # (U+2000 to U+203F).
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punctuation = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    data[symbols[:, None] + np.arange(2)] = data[
        punctuation[:, None] + np.arange(3)
    ] = SPACE
    starts, lengths = find_words(RaggedArray(data, lowercased.offsets))
    word_hashes = hash_slices(data, starts.values, lengths)
    stem_hashes = splitmix64(
        eight_byte_windows(data)[starts.values] & LOW_BYTE_MASKS[STEM_BYTES]
    )
    features = np.stack(
        [word_hashes, np.where(lengths >= STEM_BYTES, stem_hashes, word_hashes)], axis=1
    )
    return RaggedArray(features.ravel().view(np.int64), 2 * starts.offsets)


def _sample(docs: DataFrame, max_docs: int, is_positive: bool) -> DataFrame:
    """Sample the ``max_docs`` ids with the lowest hashes, keeping the maximum text per id."""
    id_hash = shiftrightunsigned(xxhash64(lit(is_positive), "doc_id"), 1)
    hashes = docs.select(id_hash.alias("lot")).distinct()
    # Prefilter to keep the sort small. Twice the expected fraction almost surely leaves enough ids.
    fraction = (2 * max_docs + 100) / max(
        docs.agg(approx_count_distinct(id_hash)).first()[0], 1
    )
    lowest_hashes = (
        hashes.where(col("lot") <= fraction * 2.0**63).orderBy("lot").limit(max_docs)
    )
    sampled = docs.where(
        id_hash <= lit(lowest_hashes.agg(F.max("lot")).first()[0]).cast("long")
    )
    texts = sampled.groupBy("doc_id").agg(make_valid_utf8(F.max("text")).alias("text"))
    return texts.select(lit(is_positive).alias("is_positive"), "text")


def _select_features(
    sample: DataFrame, positive_rate: float, max_features: int
) -> tuple[Vocabulary, np.ndarray]:
    """Select features overrepresented in the positives by G-test; return them with their lifts."""
    counts = map_batches(
        sample, _count_features, "feature long, positive long, texts long"
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(c).alias(c) for c in ("positive", "texts"))
    )
    n_positive = col("positive")
    n_texts = col("texts")

    def g_test_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (n_texts * rate))
        ).otherwise(0.0)

    g_statistic = g_test_term(n_positive, positive_rate) + g_test_term(
        n_texts - n_positive, 1 - positive_rate
    )
    lift = n_positive / (n_texts - n_positive + 1) * (1 / positive_rate - 1)
    significant = counts.where(
        (n_positive > n_texts * positive_rate) & (g_statistic >= MIN_FEATURE_SCORE)
    )
    top_features = (
        significant.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature", lift)
    )
    hashes, lifts = (
        column.to_numpy()
        for column in top_features.toArrow().sort_by("feature").columns
    )
    return Vocabulary(hashes), lifts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each feature's positive and total document frequency per batch."""
    for batch in rebatch_by_bytes(batches):
        doc_features = text_features(batch["text"]).distinct()
        is_positive = np.repeat(
            batch["is_positive"].to_numpy(zero_copy_only=False), doc_features.sizes
        )
        features, indices, doc_counts = np.unique(
            doc_features.values, return_inverse=True, return_counts=True
        )
        yield features, np.bincount(
            indices[is_positive], minlength=len(features)
        ), doc_counts


def _featurise_examples(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        examples = vocabulary.examples(batch["text"])
        yield batch["is_positive"], examples.present.to_binary(), examples.dense[:, 0]


def _dense_features(lengths: np.ndarray) -> np.ndarray:
    return np.stack([lengths, np.ones(len(lengths))], axis=1)
