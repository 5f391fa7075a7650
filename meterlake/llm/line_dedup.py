"""Boilerplate removal: drop lines that appear on many distinct sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterlake.llm.columns import (
    TEXT_KEY,
    PassthroughColumns,
    evaluate_once,
    with_text_key,
)
from meterlake.operators.lookup import join_null_safe
from meterlake.sources.scratch import ScratchTables

WHITESPACE_CHARS = " \t\r\v\f"

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from ``text``.

    ``site`` is a column or an expression, such as a URL's host. Adds ``n_lines`` (the line count
    before removal) and ``n_removed``. Lines are split on line feeds and compared by a 64-bit hash
    of their trimmed content. Repeats within one site count once toward the threshold. With
    ``keep_first``, a frequent line is retained in the document with the smallest id, so that one
    copy of a widely syndicated article is preserved.

    Blank lines are always retained. Null text stays null and has zero lines; text that is entirely
    boilerplate becomes empty. Long texts are not truncated. Null sites are excluded from the site
    counts, but their documents are still cleaned. A null id is never treated as the smallest.
    Duplicate rows get identical results, and empty input returns an empty DataFrame.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    lines = split("text", "\n")
    keyed_docs = with_text_key(
        docs.select("doc_id", "text", site).toDF("doc_id", "text", "site")
    )
    exploded = keyed_docs.select(
        *TEXT_KEY, "site", posexplode(lines).alias("number", "line")
    )
    trimmed = exploded.withColumn("line", btrim("line", lit(WHITESPACE_CHARS))).where(
        col("line") != ""
    )
    with ScratchTables() as scratch:
        hashes = {
            "line": xxhash64("line"),
            "site": when(~isnull("site"), xxhash64("site")),
        }
        occurrences = scratch.store(trimmed.withColumns(hashes))
        frequent_lines = scratch.store(
            find_frequent_lines(occurrences, min_sites, sketch_bits, scratch)
        )
        to_remove = occurrences.join(frequent_lines, "line")
        if keep_first:
            to_remove = to_remove.where(
                coalesce(col("doc_id") != col("first_doc"), lit(True))
            )
        removals = to_remove.groupBy(*TEXT_KEY).agg(
            collect_set("number").alias("going")
        )
        removals = scratch.keep(scratch.store(removals))

    cleaned_text = evaluate_once(lines, _join_retained_lines)
    output_columns = {
        "text": when(isnull("going"), col("text")).otherwise(cleaned_text),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed": coalesce(array_size("going"), lit(0)).cast("long"),
    }
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    joined = join_null_safe(with_text_key(passthrough.rows), removals, TEXT_KEY, "left")
    return passthrough.restore(
        joined.withColumns(output_columns), "n_lines", "n_removed"
    )


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int, scratch: ScratchTables
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with its ``first_doc``.

    ``occurrences`` has the columns ``line``, ``site`` and ``doc_id``. Distinct sites per line are
    estimated with a HyperLogLog sketch of ``2 ** sketch_bits`` registers. Sketches are merged
    map-side, so a line on millions of sites costs no more than a rare one. Only lines with an
    estimate near the threshold, which therefore have few sites, are counted exactly.
    """
    estimates = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.min("doc_id").alias("first_doc"),
    )
    margin = math.ceil(
        SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    candidates = scratch.store(estimates.where(col("sites") >= min_sites - margin))
    is_confident = col("sites") >= min_sites + margin
    borderline = occurrences.join(candidates.where(~is_confident), "line")
    # Grouping directly by the join key would prevent AQE from splitting skewed partitions.
    pairs = borderline.select(
        struct("line", "first_doc", "site").alias("pair")
    ).distinct()
    by_line = pairs.select("pair.*").groupBy("line", "first_doc")
    exact_counts = by_line.agg(count("site").alias("sites"))
    site_counts = candidates.where(is_confident).unionByName(exact_counts)
    return site_counts.where(col("sites") >= min_sites).select("line", "first_doc")


def _join_retained_lines(lines: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "going")
    return array_join(
        transform(retained_indices, lambda index: get(lines, index)), "\n"
    )
