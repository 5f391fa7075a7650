"""Keyed, format-preserving PII pseudonymisation in a single scan with no shuffle."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from meterlake.llm.columns import PassthroughColumns
from meterlake.llm.feistel import Permutation
from meterlake.llm.personal_formats import PII_FORMATS, PII_KINDS
from meterlake.llm.tasks import ship_library

# Every PII format contains at least one of these characters, and none spans multiple lines.
PII_PREFILTER_PATTERN = re.compile("[0-9@]")

COUNT_COLUMNS = tuple(f"n_{kind}" for kind in PII_KINDS)


def pseudonymise(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """Pseudonymise PII in ``text``, adding ``n_replaced`` and a count column per PII kind.

    Covers card numbers, IBANs, phone numbers, SSNs, IPv4 and email addresses, dates and secrets in
    key-value assignments. Only valid values are replaced: card numbers must pass the Luhn check and
    dates must exist. Each maps to another valid value in the same format. For a given key, the
    mapping is one-to-one and consistent across documents, and needs no lookup table. Pass ``undo``
    with the same key to restore the original values. Slash-separated dates are parsed month-first
    where possible, so day-first dates may not round-trip.

    Null or empty text is unchanged, with counts of 0. Long texts are not truncated. Rows are
    processed independently, so duplicates are preserved and other columns have no effect. Empty
    input returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)
    permutation = Permutation(key, undo)

    @arrow_udf(f"text binary, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}")
    def replace_pii(texts: pa.Array) -> pa.Array:
        """Return new texts and PII counts. Unchanged texts are null to reduce data transfer."""
        updated_texts: list[bytes | None] = [None] * len(texts)
        counts = np.zeros((len(PII_KINDS), len(texts)), np.int64)
        may_contain_pii = pc.match_substring_regex(
            texts, PII_PREFILTER_PATTERN.pattern
        ).fill_null(False)
        for row_idx in np.flatnonzero(may_contain_pii):
            text = texts[row_idx].as_py().decode(errors="surrogateescape")
            text, counts_by_kind = replace_personal_data(text, permutation)
            if counts_by_kind:
                updated_texts[row_idx] = text.encode(errors="surrogateescape")
                counts[:, row_idx] = [counts_by_kind[kind] for kind in PII_KINDS]
        fields = [pa.array(updated_texts, pa.binary()), *counts]
        return pa.StructArray.from_arrays(fields, ["text", *COUNT_COLUMNS])

    counts = {name: col("replaced")[name] for name in COUNT_COLUMNS}
    output_columns = {
        "text": coalesce(col("replaced.text").cast("string"), "text"),
        "n_replaced": sum(counts.values()),
    }
    passthrough = PassthroughColumns(docs, "text")
    replaced = passthrough.rows.withColumn(
        "replaced", replace_pii(col("text").cast("binary"))
    )
    return passthrough.restore(
        replaced.withColumns(output_columns | counts), "n_replaced", *COUNT_COLUMNS
    )


def replace_personal_data(text: str, permutation: Permutation) -> tuple[str, Counter]:
    """Return the pseudonymised text and the number of replacements per PII kind."""
    counts_by_kind: Counter = Counter()
    lines = text.split("\n")
    for line_idx, line in enumerate(lines):
        if not PII_PREFILTER_PATTERN.search(line):
            continue
        edits: list[tuple[int, int, str]] = []
        masked_line = line
        for pii_format in PII_FORMATS:
            if matches := list(pii_format.pseudonyms(masked_line, permutation)):
                counts_by_kind[pii_format.kind] += len(matches)
                edits += matches
                masked_line = _apply_edits(
                    masked_line,
                    [(start, end, "\0" * (end - start)) for start, end, _ in matches],
                )
        lines[line_idx] = _apply_edits(line, sorted(edits))
    return "\n".join(lines), counts_by_kind


def _apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    parts, prev_end = [], 0
    for start, end, replacement in edits:
        parts += [text[prev_end:start], replacement]
        prev_end = end
    return "".join([*parts, text[prev_end:]])
