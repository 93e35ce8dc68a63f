"""Bitmap filter that prunes candidate pairs of the Jaccard join before their texts are fetched.

A set's signature has one to two bits per token, and each token toggles the bit it hashes to. Shared tokens cancel out,
so the Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference. See
Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2020).
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    row_number,
    struct,
    when,
)

from arenamart.llm.arrays import lengths_to_offsets
from arenamart.llm.skip_index import JaccardThreshold
from arenamart.llm.workers import Columns, map_arrow_partitions

# Families with more followers than this bypass the signature filter, so all their candidates are fully verified.
_MAX_SCREENED_FOLLOWERS = 16


def compute_signatures(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute each set's signature. Lengths are powers of two, so a longer one can be XOR-folded onto a shorter one."""
    num_bits = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
    offsets = lengths_to_offsets(num_bits)
    toggle_counts = np.bincount(
        np.repeat(offsets[:-1], sizes) + (tokens & np.repeat(num_bits - 1, sizes)),
        minlength=offsets[-1],
    )
    buffers = [
        None,
        pa.py_buffer(offsets // 8),
        pa.py_buffer(np.packbits(toggle_counts & 1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def filter_by_signature(
    candidates: DataFrame,
    non_followers: DataFrame,
    followers: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Keep the family pairs (`left`, `right`) that could meet the threshold given their sets' `size` and `signature`.

    `followers` are the sets assigned to a leader. Each of the `non_followers` is a leader or a single-set `family`.
    """
    set_summary = struct("size", "signature")
    ranked = followers.withColumn(
        "number", row_number().over(Window.partitionBy("family").orderBy("doc_id"))
    )
    summaries_or_null = when(
        count("*") <= _MAX_SCREENED_FOLLOWERS, collect_set(set_summary)
    )
    follower_summaries = (
        ranked.filter(col("number") <= _MAX_SCREENED_FOLLOWERS + 1)
        .groupBy("family")
        .agg(summaries_or_null)
    )
    families = follower_summaries.union(
        non_followers.select("family", array(set_summary))
    )

    def may_match(left_sets: list[dict] | None, right_sets: list[dict] | None) -> bool:
        return not (left_sets and right_sets) or any(
            threshold.is_met(
                _overlap_upper_bound(left, right), left["size"], right["size"]
            )
            for left, right in product(left_sets, right_sets)
        )

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        mask = map(
            may_match, batch["left_sets"].to_pylist(), batch["right_sets"].to_pylist()
        )
        return (
            batch.select(["left", "right"]).filter(pa.array(mask, pa.bool_())).columns
        )

    pairs = candidates.join(families.toDF("left", "left_sets"), "left")
    pairs = pairs.join(families.toDF("right", "right_sets"), "right")
    return map_arrow_partitions(
        pairs, lambda batches: map(filter_batch, batches), "left long, right long"
    ).distinct()


def _overlap_upper_bound(left: dict, right: dict) -> int:
    min_length = min(len(left["signature"]), len(right["signature"]))
    diff_bits = 0
    concatenated = left["signature"] + right["signature"]
    for start in range(0, len(concatenated), min_length):
        diff_bits ^= int.from_bytes(concatenated[start : start + min_length])
    return (left["size"] + right["size"] - diff_bits.bit_count()) // 2
