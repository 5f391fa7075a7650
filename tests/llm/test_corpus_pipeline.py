"""End-to-end tests that run each pipeline stage in order on a synthetic corpus."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterlake.llm.queries import TRAINING_TOKENIZER
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    make_near_duplicate,
    collect_sorted_rows,
)
from tests.llm.test_token_counts import expected_ids
from tests.llm.test_toxicity import append_insults

FOOTER = "All rights reserved."
TOXIC = range(0, 600, 6)
STORY = generate_text(300, "story")
REPRINT = generate_text(80, "reprint")
LONG_TEXT = generate_text(30_000, "long")


def write_tables(directory, docs, labelled_ids):
    toxic = pa.array(
        [None if n == 1 else int(n in TOXIC) for n in labelled_ids], pa.int32()
    )
    labels = pa.table({"doc_id": pa.array(labelled_ids, pa.int64()), "toxic": toxic})
    pq.write_table(labels, directory / "labels.parquet")
    pq.write_table(docs, directory / "documents.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return each stage's output, read back from Parquet and keyed by stage name."""
    rows = []
    for n in range(600):
        # Use four insults so every toxic text shares words with the few labelled positives.
        text = (
            append_insults(append_insults(generate_text(60, n), n), n + 1)
            if n in TOXIC
            else generate_text(60, n)
        )
        rows.append((n, f"{text}\n{FOOTER}", f"site {n % 13}" if n % 2 else "hot"))
    rows += [(1_000 + n, REPRINT, f"site {n}") for n in range(12)]
    rows += [
        (2_000, STORY),
        (2_000, STORY),
        (2_001, STORY),
        (2_002, make_near_duplicate(STORY, 100, 1)),
    ]
    rows += [
        (3_000, None),
        (3_001, "", None),
        (None, "no id", None),
        (3_002, LONG_TEXT, "hot"),
    ]
    directory = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, rows)
    data_dir = write_tables(directory, docs.toArrow(), range(400))
    results = {"start": docs}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, data_dir).write.parquet(str(directory / name))
        results[name] = docs = spark.read.parquet(str(directory / name))
    return results


def ids(docs):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))


def test_all_stages_except_last_preserve_document_schema(after):
    assert all(
        docs.dtypes == after["start"].dtypes for docs in list(after.values())[:-1]
    )


def test_removes_labelled_and_unlabelled_toxic_documents(after):
    assert ids(after["toxicity"]) == ids(after["start"]) - Counter(TOXIC)


def test_deduplicates_lines_and_drops_emptied_documents(after):
    assert ids(after["line_dedup"]) == ids(after["toxicity"]) - Counter(
        range(1_001, 1_012)
    )
    rows = collect_sorted_rows(after["line_dedup"], "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in rows if FOOTER in (text or "")] == [1]
    assert all(n_chars == len(text or "") for _, text, n_chars in rows)


def test_keeps_one_document_per_near_duplicate_group(after):
    assert ids(after["jaccard_join"]) == ids(after["line_dedup"]) - Counter(
        [2_000, 2_001, 2_002]
    )


def test_mixing_downsamples_dominant_source_without_repeating_documents(after):
    input_df = after["jaccard_join"]
    mixed_df = after["mixing"]
    assert ids(mixed_df) < ids(input_df) - Counter([3_000, 3_001])
    hot_rate, other_rate = (
        mixed_df.where(predicate).count() / input_df.where(predicate).count()
        for predicate in ("source = 'hot'", "source LIKE 'site%'")
    )
    assert hot_rate < other_rate and other_rate > 0.8


def test_packs_every_token_in_the_mixture(after):
    token_counts_df = after["packing"].groupBy("doc_id").sum("length")
    assert collect_sorted_rows(token_counts_df) == [
        (doc_id, len(expected_ids(TRAINING_TOKENIZER, text)) + 1)
        for doc_id, text in collect_sorted_rows(after["mixing"], "doc_id", "text")
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, DOCUMENTS_SCHEMA.empty_table(), [])
    )
    assert "token_ids" in packed_df.columns and not packed_df.collect()
