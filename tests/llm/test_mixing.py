"""Tests for mixing exponent selection and weighted sampling of sources."""

import math

import numpy as np
import pytest

from meterlake.llm.mixing import MixingConfig, get_sampled_documents, mix_sources
from tests.llm.corpora import documents, collect_sorted_rows

SIZES = np.array([9_000.0, 900.0, 50.0])
COUNTS = np.array([1.0, 1.0, 2.0])


def expected_weights(exponent):
    raw_weights = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


def make_sized_documents(spark, rows):
    """Create a documents DataFrame that uses the character count as the token count."""
    return documents(spark, rows).withColumnRenamed("n_chars", "n_tokens")


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    weights = expected_weights(
        MixingConfig(target_entropy=0.8, max_epochs=math.inf).exponent(SIZES, COUNTS)
    )
    assert -weights @ np.log(weights) == pytest.approx(0.8 * math.log(4))
    weights = expected_weights(
        MixingConfig(target_entropy=0.8, max_epochs=4).exponent(SIZES, COUNTS)
    )
    assert weights[-1] * 10_000 / 50 == pytest.approx(4)
    assert MixingConfig(target_entropy=0.1).exponent(SIZES, COUNTS) == 1
    assert MixingConfig(max_epochs=1).exponent(SIZES, COUNTS) == pytest.approx(1)
    assert MixingConfig(target_entropy=1).exponent(SIZES[:1], COUNTS[:1]) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixingConfig(budget=2, max_epochs=1.5)


def test_sampling_fills_budget_by_epoch_and_interleaves_sources(many_tasks):
    sources = ["hot"] * 3_000 + ["middle"] * 600 + [None] * 150
    rows = [(n, "x" * (1 + n * n % 19), source) for n, source in enumerate(sources)]
    docs = make_sized_documents(many_tasks, rows)
    config = MixingConfig(0.9, 0.9, max_epochs=3.5, block_tokens=100)

    samples_df = mix_sources(docs, config)

    assert collect_sorted_rows(
        mix_sources(docs.repartition(5), config)
    ) == collect_sorted_rows(samples_df)
    samples_pdf = (
        samples_df.toArrow().to_pandas().fillna("none").sort_values("position")
    )
    docs_by_source = (
        docs.toArrow().to_pandas().fillna({"source": "none"}).groupby("source")
    )
    raw_weights = docs_by_source.n_tokens.sum() ** samples_pdf.exponent[0]
    for source, source_samples in samples_pdf.groupby("source"):
        weight, source_docs = raw_weights[
            source
        ] / raw_weights.sum(), docs_by_source.get_group(source)
        budget = 0.9 * weight * docs_by_source.n_tokens.sum().sum()
        assert source_samples.n_tokens.sum() == pytest.approx(budget, abs=10)
        assert list(source_samples.token_offset + source_samples.n_tokens) == list(
            source_samples.n_tokens.cumsum()
        )
        *full_epochs, last_epoch = (
            epoch for _, epoch in source_samples.groupby("epoch")
        )
        assert all(
            sorted(epoch.doc_id) == list(source_docs.doc_id) for epoch in full_epochs
        )
        assert (
            last_epoch.doc_id.is_unique
            and (last_epoch.block.diff() != 0).sum() == last_epoch.block.nunique()
        )
        assert len({tuple(epoch.block.unique()) for epoch in full_epochs}) == len(
            full_epochs
        )
        early_samples = samples_pdf[samples_pdf.position < 0.2]
        token_fraction = (
            early_samples.n_tokens[early_samples.source == source].sum()
            / early_samples.n_tokens.sum()
        )
        assert token_fraction == pytest.approx(weight, abs=0.01)
    assert samples_pdf.groupby("source").epoch.max().to_dict() == {
        "hot": 0,
        "middle": 1,
        "none": 3,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "ab"),
        (1, "ab"),
        (2, None),
        (3, ""),
        (None, "abc"),
        (4, "x" * 10**6, None),
    ]
    docs = (
        make_sized_documents(spark, rows)
        .replace({0: None}, subset="n_tokens")
        .union(make_sized_documents(spark, [(5, "")]))
    )
    samples_df = mix_sources(docs, MixingConfig(budget=2, target_entropy=0))
    expected_per_epoch = [(None, 3), (1, 4), (4, 10**6)]
    assert collect_sorted_rows(samples_df, "doc_id", "n_tokens", "epoch") == [
        (*d, e) for d in expected_per_epoch for e in (0, 1)
    ]
    mixed_df = get_sampled_documents(docs, samples_df)
    assert mixed_df.columns == docs.columns
    assert (
        collect_sorted_rows(mixed_df, "doc_id")
        == [(None,)] * 2 + [(1,)] * 4 + [(4,)] * 2
    )
