"""Helpers for building small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)

# Column names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "lines",
        "line",
        "going",
        "site",
        "bytes",
        "replaced",
        "node",
        "size",
        "place",
    ),
    *(
        "goes",
        "position",
        "block",
        "shard",
        "lot",
        "count",
        "carried_0",
        "right_doc_id",
        "a.b `c`",
    ),
)


def generate_text(words: int, seed: Hashable) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(str(seed))
    letters = (rng.choices("aeioutnsrlé", k=rng.randint(2, 7)) for _ in range(words))
    return " ".join(map("".join, letters))


def make_near_duplicate(text: str, words_per_edit: int, seed: Hashable) -> str:
    """Return a copy with about one in ``words_per_edit`` words replaced (always at least one)."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), max(len(words) // words_per_edit, 1)):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source])`` tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": [*source, "web"][0],
            "n_chars": len(text or ""),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, plus the conflicting columns."""
    return _with_conflicting_columns(spark.createDataFrame(make_documents_table(rows)))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(vec_id, embedding)`` tuples, plus the conflicting columns."""
    records = [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows]
    return _with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, EMBEDDINGS_SCHEMA))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first.

    Also asserts that the conflicting columns, if present, are unchanged.
    """
    records = df.toArrow().to_pylist()
    if CONFLICTING_COLUMNS[-1] in df.columns:
        assert all(
            record[name] == name for record in records for name in CONFLICTING_COLUMNS
        )
    rows = (tuple(record[name] for name in columns or df.columns) for record in records)
    return sorted(
        rows,
        key=lambda row: [(value is not None, _to_comparable(value)) for value in row],
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component, by brute-force label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def _to_comparable(value: object) -> object:
    return str(value) if isinstance(value, list) else value
