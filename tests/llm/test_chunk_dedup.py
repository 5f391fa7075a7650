"""Tests for content-defined chunking and chunk-based passage deduplication."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.chunk_dedup import (
    GEAR_TABLE,
    Chunking,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpora import documents, generate_text, collect_sorted_rows


def chunk_texts(*texts, chunking=Chunking()):
    chunks_by_row = [[] for _ in texts]
    for row, start, end, _ in zip(*chunking.chunks(pa.array(texts, pa.string()))):
        chunks_by_row[row].append(texts[row].encode()[start:end].decode())
    return chunks_by_row


def reference_deduplicate(texts):
    seen = set()

    def is_duplicate(chunk):
        return chunk in seen or seen.add(chunk)

    for chunks in chunk_texts(*texts):
        runs = [
            (duplicated, "".join(run))
            for duplicated, run in groupby(chunks, is_duplicate)
        ]
        yield "".join(
            run for duplicated, run in runs if not duplicated or len(run.encode()) < 128
        )


def test_vectorised_gear_hash_matches_rolling_hash():
    data = np.frombuffer(generate_text(50, 1).encode(), np.uint8)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append((2 * rolling_hashes[-1] + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


PERIODIC_TEXTS = st.text("😀é \n", max_size=3).map(lambda period: period * 40)


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | PERIODIC_TEXTS, min_size=1))
def test_chunking_is_lossless_utf8_safe_and_independent_of_other_rows(texts):
    chunking = Chunking(reach=5, max_bytes=20)
    for text, chunks in zip(texts, chunk_texts(*texts, chunking=chunking)):
        assert "".join(chunks) == (text or "") and [chunks] == chunk_texts(
            text, chunking=chunking
        )
        assert all(0 < len(chunk.encode()) <= 23 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    for text in (generate_text(2_000, 1), generate_text(2_000, 1).replace(" ", "中")):
        before, after = chunk_texts(text, f"{text[:5_000]}inserted{text[5_000:]}")
        assert len(before) > 300 and len(set(before) - set(after)) <= 3


def test_removes_duplicate_passages_over_fifty_words_and_keeps_clean_documents(
    many_tasks,
):
    def add_context(passage, seed):
        return f"{generate_text(30 + seed % 7, ('before', seed))} {passage} {generate_text(30, ('after', seed))}"

    passages = [generate_text(51, ("passage", n)) for n in range(100)]
    clean_texts = [
        add_context(generate_text(15, "a common phrase"), 1_000 + n) for n in range(100)
    ]
    duplicate_passages = passages * 2 + passages[:1] * 150
    texts = clean_texts + [
        add_context(passage, n) for n, passage in enumerate(duplicate_passages)
    ]

    deduplicated_df = remove_repeated_passages(documents(many_tasks, enumerate(texts)))
    rows = collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "removed_bytes", "removed_spans"
    )
    _, output_texts, removed_bytes, spans = zip(*rows)

    assert list(output_texts) == list(reference_deduplicate(texts))
    assert list(output_texts[:200]) == texts[:200] and min(removed_bytes[200:]) >= 128
    assert sum(removed_bytes[200:300]) >= 0.75 * len("".join(passages).encode())
    for text, output_text, (span,) in zip(texts[200:], output_texts[200:], spans[200:]):
        assert (
            text.encode()[: span["start"]] + text.encode()[span["end"] :]
            == output_text.encode()
        )


def test_handles_edge_case_rows(spark):
    story = generate_text(60, 1)
    long_text = generate_text(200_000, 2)
    dashes = "—" * 50_000
    rows = [
        (1, story),
        (1, story),
        (2, story),
        (2, story),
        (None, story, None),
        (3, None),
        (4, ""),
    ]
    rows += [(5, "short"), (6, "short"), (7, long_text), (8, long_text), (9, dashes)]
    *actual, (_, remaining_dashes, removed_bytes) = collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows)),
        "doc_id",
        "text",
        "removed_bytes",
    )
    assert actual == [
        (None, "", len(story.encode())),
        *[(1, story, 0)] * 2,
        *[(2, "", len(story.encode()))] * 2,
        *[
            (3, None, 0),
            (4, "", 0),
            (5, "short", 0),
            (6, "short", 0),
            (7, long_text, 0),
        ],
        (8, "", len(long_text.encode())),
    ]
    assert 0 < len(remaining_dashes) < 300 and len(
        remaining_dashes.encode()
    ) + removed_bytes == len(dashes.encode())
