"""Candidate generation for the Jaccard join, using an inverted index of set prefixes with block skipping.

Each token's posting list is split into blocks by set size, and each block is sorted by the token's position in the
set. A later position means a lower upper bound on the overlap. A probe therefore visits only the blocks that pass the
length filter, and stops scanning each at the first entry that fails the positional filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from arenamart.llm.arrays import chunk_by_weight, concat_ranges, run_start_mask
from arenamart.llm.shingle_sets import FIRST_COMMON_TOKEN
from arenamart.llm.workers import Columns, map_arrow_partitions, iter_group_batches
from arenamart.operators.lookup import sparse_join
from arenamart.scratch import Materializer

_ENTRIES_PER_BATCH = 1 << 18

# Expected number of postings sampled to estimate the length of a list that is right at the split threshold.
_SAMPLES_PER_LIST = 16


@dataclass(frozen=True)
class JaccardThreshold:
    """Size and overlap bounds implied by a minimum Jaccard similarity, in integer arithmetic on arrays or columns."""

    similarity: Fraction

    def is_met(self, overlap, size, other_size):
        numerator, denominator = self.similarity.as_integer_ratio()
        return overlap * (denominator + numerator) >= (size + other_size) * numerator

    def min_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.similarity.as_integer_ratio()
        return -(-(size + other_size) * numerator // (denominator + numerator))

    def min_size(self, size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.similarity.as_integer_ratio()
        return -(-size * numerator // denominator)

    def max_size(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the largest set size that meets the threshold with a set of `size`, given `overlap` shared tokens."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return overlap * (denominator + numerator) // numerator - size

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length within which similar sets are guaranteed to share a token."""
        return np.minimum(size - self.min_size(size) + 1, size)


def find_candidate_family_pairs(
    postings: DataFrame,
    threshold: JaccardThreshold,
    max_list_entries: int,
    store: Materializer,
) -> DataFrame:
    """Return the distinct pairs (`left` < `right`) of families that may contain similar sets.

    Each row of `postings` holds a prefix `token`, its `position`, and the `size` and `family` of its set.
    """

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_group_batches(batches, ["token", "cell"], _ENTRIES_PER_BATCH):
            yield from probe_posting_lists(batch, threshold)

    # A set is only probed by sets at least as large, so a shorter prefix is enough for indexing.
    size = col("size").cast("long")
    postings = postings.withColumn(
        "is_indexed", threshold.is_met(size - col("position"), size, size)
    )
    posting_lists = split_long_posting_lists(
        postings, max_list_entries, store
    ).repartition("token", "cell")
    sorted_lists = posting_lists.sortWithinPartitions(
        "token", "cell", "size", "position"
    )
    return map_arrow_partitions(
        sorted_lists, probe_partition, "left long, right long"
    ).distinct()


def probe_posting_lists(
    batch: pa.RecordBatch, threshold: JaccardThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of different families. `batch` must hold complete lists, sorted by size and position."""
    token, cell, family = (
        batch[name].to_numpy() for name in ("token", "cell", "family")
    )
    size, position = (
        batch[name].to_numpy().astype(np.int64) for name in ("size", "position")
    )
    is_list_start = run_start_mask(token, cell)
    list_key = is_list_start.cumsum() << 32
    in_multi_entry_list = ~(is_list_start & np.roll(is_list_start, -1))
    entries, probes = (
        np.flatnonzero(in_multi_entry_list & batch[flag].to_numpy(zero_copy_only=False))
        for flag in ("is_indexed", "is_probe")
    )
    is_block_start = run_start_mask(list_key[entries], size[entries])
    (block_starts,) = is_block_start.nonzero()
    block_set_sizes = size[entries[block_starts]]
    block_keys = list_key[entries[block_starts]] + block_set_sizes
    entry_keys = (is_block_start.cumsum() - 1 << 32) + position[entries]

    max_set_size = np.minimum(
        size[probes], threshold.max_size(size[probes], size[probes] - position[probes])
    )
    first_block = np.searchsorted(
        block_keys, list_key[probes] + threshold.min_size(size[probes])
    )
    block_counts = np.maximum(
        np.searchsorted(block_keys, list_key[probes] + max_set_size, "right")
        - first_block,
        0,
    )
    for probe_chunk in chunk_by_weight(block_counts, _ENTRIES_PER_BATCH):
        probe_idx = np.repeat(probes[probe_chunk], block_counts[probe_chunk])
        block_idx = concat_ranges(first_block[probe_chunk], block_counts[probe_chunk])
        max_position = block_set_sizes[block_idx] - threshold.min_overlap(
            size[probe_idx], block_set_sizes[block_idx]
        )
        match_counts = (
            np.searchsorted(entry_keys, (block_idx << 32) + max_position, "right")
            - block_starts[block_idx]
        )
        for match_chunk in chunk_by_weight(match_counts, _ENTRIES_PER_BATCH):
            probe_family = family[
                np.repeat(probe_idx[match_chunk], match_counts[match_chunk])
            ]
            entry_family = family[
                entries[
                    concat_ranges(
                        block_starts[block_idx[match_chunk]], match_counts[match_chunk]
                    )
                ]
            ]
            yield np.minimum(probe_family, entry_family)[
                probe_family != entry_family
            ], np.maximum(probe_family, entry_family)[probe_family != entry_family]


def split_long_posting_lists(
    postings: DataFrame, max_list_entries: int, store: Materializer
) -> DataFrame:
    """Assign each posting a `cell`, salting long lists into a grid to mitigate skew.

    Each probe is replicated across one grid row, and each indexed entry across one grid column.
    """
    unsplit_columns = {"cell": lit(0).cast("long"), "is_probe": lit(True)}
    grids = store(_compute_grid_sizes(postings, max_list_entries), "long-lists")
    if grids.isEmpty():
        return postings.withColumns(unsplit_columns)

    def hash_bucket(dimension: str) -> Column:
        return pmod(xxhash64("family", "size"), col(dimension))

    def replicate(
        df: DataFrame, dimension: str, cell: Column, is_probe: bool
    ) -> DataFrame:
        df = df.withColumn("each", explode(sequence(lit(0), col(dimension) - 1)))
        cell_columns = {
            "cell": cell,
            "is_probe": lit(is_probe),
            "is_indexed": lit(not is_probe),
        }
        return df.withColumns(cell_columns).drop("each", "rows", "columns")

    skewed = sparse_join(postings, grids, ["token"]).filter(col("columns") > 0)
    probes = replicate(
        skewed, "columns", hash_bucket("rows") * col("columns") + col("each"), True
    )
    entries = replicate(
        skewed.filter("is_indexed"),
        "rows",
        col("each") * col("columns") + hash_bucket("columns"),
        False,
    )
    return (
        sparse_join(postings, grids, ["token"], "left_anti")
        .withColumns(unsplit_columns)
        .unionByName(probes.union(entries))
    )


def _compute_grid_sizes(postings: DataFrame, max_list_entries: int) -> DataFrame:
    """Return the number of grid `rows` and `columns` for each `token` with a long posting list.

    Lists of common tokens are counted exactly. In a large corpus a rare token can also have a long list, but nearly all
    have a single posting, so their lengths are estimated from a sample. Estimation errors do not affect correctness.
    """
    sample_stride = max(1, max_list_entries // _SAMPLES_PER_LIST)
    is_common = col("token") >= FIRST_COMMON_TOKEN
    is_sampled = pmod(xxhash64("token", "family", "size"), sample_stride) == 0
    lists_per_posting = when(is_common, 1).otherwise(sample_stride) / max_list_entries
    num_rows = ceil(count("*") * lists_per_posting)
    # Only an exact count can prove that a list has no indexed entries, so sampled lists get at least one column.
    num_columns = greatest(
        ceil(count_if("is_indexed") * lists_per_posting), (~is_common).cast("long")
    )
    grids = (
        postings.filter(is_common | is_sampled)
        .groupBy("token")
        .agg(num_rows.alias("rows"), num_columns.alias("columns"))
    )
    return grids.filter(col("rows") > 1)
