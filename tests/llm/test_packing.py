"""Tests that sequence packing is lossless and its assignments match a naive reference."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.packing import (
    PackingConfig,
    assign_pieces,
    pack_documents,
    sequence_pieces,
)
from meterlake.llm.queries import TRAINING_TOKENIZER
from meterlake.llm.tasks import repartition_to_cores
from tests.llm.corpora import documents, generate_text, collect_sorted_rows
from tests.llm.test_token_counts import expected_ids


def reference_pack(lengths, config):
    capacities = config.capacities(sum(lengths))
    costs, assignments = [0.0] * len(capacities), []
    pending = [(length, doc, 0) for doc, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda piece: (piece[0], -piece[1]))
        length, doc, start = pending.pop()
        candidates = [
            sequence
            for sequence, capacity in enumerate(capacities)
            if capacity >= length
        ]
        sequence = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else capacities.index(max(capacities))
        )
        n_packed = min(length, capacities[sequence])
        assignments.append([sequence, doc, start, n_packed])
        capacities[sequence] -= n_packed
        costs[sequence] += config.cost(n_packed)
        pending += [(length - n_packed, doc, start + n_packed)] * (n_packed < length)
    return sorted(assignments)


@settings(deadline=None)
@given(st.lists(st.integers(1, 80), max_size=40), st.sampled_from([1, 24, 32]))
def test_assigns_longest_piece_to_lowest_cost_sequence_with_capacity(
    lengths, max_tokens
):
    config = PackingConfig(max_tokens, model_width=1)
    actual = assign_pieces(np.array(lengths, int), config)
    assert actual.tolist() == reference_pack(lengths, config)


def test_distributes_long_documents_to_balance_sequence_costs():
    config = PackingConfig(64, model_width=1)
    sequence, _, _, length = assign_pieces(np.array([32] * 10 + [4] * 80), config).T
    assert np.bincount(sequence, config.cost(length)) == pytest.approx([160] * 10)


def test_token_ids_round_trip_without_padding(spark):
    texts = [None, "", "a <|endoftext|> b", generate_text(5_000, 0)]
    texts += [generate_text(n % 40, n) for n in range(200)]
    config = PackingConfig(max_tokens=64, shard_tokens=500)
    sequences = pack_documents(
        documents(spark, enumerate(texts)), TRAINING_TOKENIZER, config
    )
    pieces = sequence_pieces(sequences).toArrow().to_pandas()

    assert list(pieces.ids_crc32) == list(map(zlib.crc32, pieces.token_ids))
    assert set(pieces.doc_id) == set(range(len(texts)))
    for doc_id, group in pieces.sort_values("start").groupby("doc_id"):
        ids = [*expected_ids(TRAINING_TOKENIZER, texts[doc_id]), 0]
        assert np.frombuffer(b"".join(group.token_ids), "<u4").tolist() == ids
        assert list(group.start + group.length) == list(group.length.cumsum())
        assert set(group.doc_tokens) == {len(ids)}
    tokens_by_sequence = dict(
        collect_sorted_rows(sequences, "sequence_id", "token_ids")
    )
    for sequence_id, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert b"".join(group.token_ids) == tokens_by_sequence[sequence_id]
        assert list(group.offset + group.length) == list(group.length.cumsum())
        assert group.length.sum() in (1, 2, 4, 8, 16, 32, 64)


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    docs = documents(spark, [(1, "one"), (1, "one"), (None, "two"), (None, None, None)])
    pieces = sequence_pieces(pack_documents(docs.coalesce(1), TRAINING_TOKENIZER))
    assert collect_sorted_rows(pieces, "doc_id", "length") == [
        (None, 1),
        (None, 2),
        (1, 2),
        (1, 2),
    ]


def test_repartition_preserves_stored_order_within_partitions(spark, tmp_path, capsys):
    source_df = documents(spark, [(-n, "text") for n in range(200)]).coalesce(1)
    source_df.write.parquet(str(tmp_path / "docs"))
    repartitioned_df = repartition_to_cores(spark.read.parquet(str(tmp_path / "docs")))
    assert repartitioned_df.columns == source_df.columns

    partition_ids_df = repartitioned_df.selectExpr(
        "spark_partition_id() AS part", "doc_id"
    )
    partition_ids_df.explain("formatted")
    plan = capsys.readouterr().out
    assert ") Sort" in plan and "ReadSchema: struct<doc_id:bigint>" in plan
    assert (
        partition_ids_df.toArrow()
        .to_pandas()
        .groupby("part")
        .doc_id.is_monotonic_decreasing.all()
    )
