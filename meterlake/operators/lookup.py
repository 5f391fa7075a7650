"""Null-safe, many-to-one joins against lookup tables."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StringType

from meterlake.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20

# A key is hot if it has more than 1 / HOT_KEYS of all rows, so fewer than HOT_KEYS can be hot.
HOT_KEYS = 10_000

# Maximum number of keys to inline in an IN predicate.
FILTER_KEYS = 1_000

# Maximum Bloom filter size in 64-bit words, so it is always small enough to broadcast.
BLOOM_WORDS = 2**21
BLOOM_BITS_PER_KEY = 3


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (col(a).eqNullSafe(col(b)) for a, b in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a flat schema. ``is_small`` means it can be broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize a DataFrame and check whether it is small enough to broadcast."""
        df = materialize(df)
        return cls(df, _can_broadcast(df))

    @classmethod
    def of_collected(cls, spark: SparkSession, table: pa.Table) -> Lookup:
        """Build a lookup from a driver-side Arrow table, whose size is known without a job."""
        return cls(spark.createDataFrame(table), table.nbytes <= BROADCAST_BYTES)

    @property
    def side(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Intended for joins without skew."""
        return broadcast(self.table) if self.is_small else self.table

    def part(self, condition: Column, *columns: Column | str) -> Lookup:
        """Filter and project the lookup, rechecking the size if the full table is large."""
        subset_df = self.table.where(condition).select(*columns)
        return Lookup(subset_df, self.is_small or _can_broadcast(subset_df))

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Pre-filter ``df`` before an inner join on a non-null key.

        A small key set becomes an IN predicate, which lets Parquet scans skip row groups.
        Otherwise ``df`` is returned unchanged.
        """
        values = [value for (value,) in self.table.select(key).take(FILTER_KEYS + 1)]
        return df.where(col(key).isin(values)) if len(values) <= FILTER_KEYS else df

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Inner or left join ``df`` to the lookup table, handling skewed keys.

        A small table is broadcast. A large one uses a salted join with a single shuffle: rows with
        a hot key are salted, and the matching lookup row is replicated for each salt value. Pass
        the row ``count`` per key as ``counts`` if available, to avoid an extra scan of the keys.
        """
        if self.is_small:
            return join_null_safe(df, self.side, keys, how)
        if counts is None:
            counts = materialize(df.groupBy(*keys).count())
        rows_per_salt = max((counts.agg(F.sum("count")).first()[0] or 0) / HOT_KEYS, 1)
        hot_keys_df = counts.select(
            *keys, ceil(col("count") / rows_per_salt).alias("_slice")
        )
        hot_keys_df = broadcast(materialize(hot_keys_df.where(col("_slice") > 1)))
        num_salts = coalesce("_slice", lit(1))
        # Salt by source partition ID, since duplicate rows would all hash to the same salt.
        salted_df = join_null_safe(df, hot_keys_df, keys, "left").withColumn(
            "_slice", spark_partition_id() % num_salts
        )
        replicated_df = join_null_safe(
            self.table, hot_keys_df, keys, "left"
        ).withColumn("_slice", explode(sequence(lit(0), num_salts - 1)))
        return join_null_safe(salted_df, replicated_df, [*keys, "_slice"], how).drop(
            "_slice"
        )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose keys may be in ``keys_df``, without shuffling ``df``.

    Uses a Bloom filter of bounded size. The false positive rate is about 0.1% for two million keys
    and 5% for twenty million.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6 * BLOOM_BITS_PER_KEY), lit(BLOOM_WORDS))
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(BLOOM_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in offsets
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    # Use an inner join: a semi join would be pushed into each union branch, duplicating the filter.
    return df.join(bloom, might_contain).drop("_word", "_bits")


def with_share(
    counts: DataFrame, keys: Sequence[str], count_col: str, share_col: str
) -> DataFrame:
    """Add each row's share of its group's total count, without shuffling a group into one task."""
    counts = materialize(counts)
    totals = Lookup.of(counts.groupBy(*keys).agg(F.sum(count_col).alias(share_col)))
    return totals.attach(counts, keys).withColumn(
        share_col, col(count_col) / col(share_col)
    )


def _can_broadcast(df: DataFrame) -> bool:
    string_cols = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    fixed_bytes = lit(8 * (len(df.columns) + 1))
    row_bytes = sum(
        (coalesce(octet_length(c), lit(0)) for c in string_cols), fixed_bytes
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
