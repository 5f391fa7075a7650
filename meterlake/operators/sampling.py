"""Uniform samples of an exact size that depend on the rows alone, not on their order or files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    rand,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from meterlake.operators.lookup import Lookup

# Buckets are measured on a part of the rows that leaves about this many in each.
SAMPLED_ROWS_PER_BUCKET = 30


def sample_per_stratum(
    rows: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Draw ``size`` rows from each stratum, or all if it has fewer, without replacement.

    Every copy of every row runs a race with an exponential finishing time, hashed from the row and
    the seed, and the first ``size`` to finish are drawn. Of ``c`` copies the first finishes after
    an exponential time divided by ``c``, the next after a further one divided by ``c - 1``, and so
    on. Repeated rows thus get their fair chance although few of their copies are ever spelled out.

    Of a stratum's ``n`` rows only some multiple of ``sqrt(n * size)`` are shuffled.
    """
    if size < 1:
        raise ValueError("a sample needs a size of at least 1")
    columns = rows.columns
    copy = col("copy")
    copies = col("copies")
    deadline = col("deadline")

    def wait_for(copy_number: Column) -> Column:
        bits = shiftrightunsigned(xxhash64("row_hash", copy_number.cast("long")), 12)
        return -log((bits + 0.5) / 2.0**52)

    # Fewer than `size` finish by the deadline with a probability below 1e-20 (Chernoff bound).
    candidates = size + 10 * math.sqrt(size) + 100
    # Hash functions skip nulls, so the places of the nulls are hashed as well.
    row_hash = xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))
    n = col("count")
    buckets = ceil(sqrt(n * candidates))
    plans = (
        rows.groupBy(*strata)
        .count()
        .select(
            *strata,
            coalesce(-log1p(-candidates / n), lit(math.inf)).alias("deadline"),
            buckets.alias("buckets"),
            least(SAMPLED_ROWS_PER_BUCKET * buckets / n, lit(1.0)).alias(
                "measured_share"
            ),
            least(n / buckets, lit(SAMPLED_ROWS_PER_BUCKET)).alias("usual"),
        )
    )
    hashed = Lookup.of(plans).attach(rows, strata).withColumn("row_hash", row_hash)
    contenders = (
        _with_duplicate_count_bound(hashed, strata)
        .where(wait_for(lit(1)) / col("most_copies") <= deadline)
        .groupBy(*columns, "row_hash", "deadline")
        .agg(count("*").alias("copies"))
        .where(wait_for(lit(1)) / copies <= deadline)
    )

    copies_so_far = Window.partitionBy(*columns).orderBy(copy)
    finish = F.sum(wait_for(copy) / (copies - copy + 1)).over(copies_so_far)
    place = row_number().over(Window.partitionBy(*strata).orderBy("finish", *columns))
    return (
        contenders.withColumn(
            "copy", explode(sequence(lit(1), least(copies, lit(size))))
        )
        .withColumn("finish", finish)
        .where(col("finish") <= deadline)
        .withColumn("place", place)
        .where(col("place") <= size)
        .select(*columns)
    )


def _with_duplicate_count_bound(hashed: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Bound each row's copies by the size of its hash bucket, which rules most rows out early.

    Where buckets are measured on a random part of the rows, the bound has so wide a margin that it
    fails less than once in 1e12 times. Which part that is therefore has no say in the result.
    """
    keys = [*strata, "bucket"]
    share = col("measured_share")
    usual = col("usual")
    ordinary = usual + 3 * sqrt(usual) + 1
    bucketed = hashed.withColumn("bucket", pmod("row_hash", "buckets"))
    part = bucketed.where(rand(0) < share)
    measured = part.groupBy(*keys, "usual").agg(count("*").alias("seen"))
    crowded = Lookup.of(measured.where(col("seen") > ordinary).drop("usual"))
    seen = coalesce("seen", ordinary)
    most = (seen + 8 * sqrt(seen * (1 - share)) + 30 * sqrt(1 - share)) / share
    return crowded.attach(bucketed, keys, "left").withColumn("most_copies", most)
