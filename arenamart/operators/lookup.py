"""Joins between a small key set and a much larger table that avoid shuffling the whole table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from arenamart.operators.joins import null_safe_join, semi_join
from arenamart.scratch import materialize_with_count

# Up to this many keys, rely on Spark's automatic broadcast join threshold.
FEW_KEYS = 100_000

# Maximum size of the key hash bitmap in 64-bit words (16 MB), regardless of the number of keys.
_BITMAP_WORDS = 1 << 21


def sparse_join(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` for a materialized `lookup_df` that matches few rows but may be too large to broadcast.

    A bitmap of its key hashes is broadcast instead, as a Bloom-style prefilter. Only the rows of `large_df` that
    pass are shuffled for the exact join. Left and anti joins read the remaining rows in a second scan.
    """
    joined = null_safe_join(
        filter_possible_matches(large_df, lookup_df, keys), lookup_df, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        filter_definite_misses(large_df, lookup_df, keys), allowMissingColumns=True
    )


def filter_possible_matches(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `large_df` to the keys in `lookup_df` without shuffling it. The result may include false positives."""
    return large_df.join(*_build_key_bitmap(lookup_df, keys), "left_semi")


def filter_definite_misses(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the complement of `filter_possible_matches`. Equal keys are classified the same way in any table."""
    return large_df.join(*_build_key_bitmap(lookup_df, keys), "left_anti")


def _build_key_bitmap(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of key hashes, one row per word, and a join condition that tests a key's bit."""
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = broadcast(
        rows.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    return bitmap, (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )


@dataclass(frozen=True)
class KeySet:
    """The materialized distinct keys affected by an incremental batch. Null is treated as a regular key value."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        return cls(*materialize_with_count(rows.select(*keys).distinct(), "keys"))

    def on(self, *columns: str) -> Self:
        """Return a key set that matches on a subset of the key columns."""
        return replace(self, rows=self.rows.select(*columns))

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in this set."""
        if self.size > FEW_KEYS:
            return sparse_join(df, self.rows, self.rows.columns, "left_semi")
        return semi_join(df, self.rows, self.rows.columns)
