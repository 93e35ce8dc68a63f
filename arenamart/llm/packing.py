"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999), and Fleszar and Hindi
(2002), who seed each bin with the longest remaining item. A document is split only if it exceeds the context window.
The pieces are hash-partitioned into shards of bounded size, which are packed independently; each shard leaves about
one window partially filled.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from arenamart.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from arenamart.llm.bpe import BpeCodec
from arenamart.llm.tables import row_as_struct
from arenamart.llm.workers import Columns, prepare_workers
from arenamart.scratch import materialize, materialize_with_count

PIECES_PER_SHARD = 4096

# A shard that exceeds twice its target size by more than this margin indicates a hot key, not random variation.
_HOT_KEY_PIECES = 64

_TOKEN_ID_DTYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame, codec: BpeCodec, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into full windows and a remainder.

    Each piece has the `doc_id`, its `start` offset within the document's `doc_tokens` tokens, its `length`, and its
    `ids` as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`.
    Rows with a null or duplicate id are split like any other row.
    """

    def split_batch(doc_ids: pa.Array, encoded: pa.ListArray) -> Columns:
        token_ids, token_counts = from_lists(encoded)
        token_ids = np.insert(token_ids, token_counts.cumsum(), end_id).astype(
            _TOKEN_ID_DTYPE
        )
        doc_tokens = token_counts + 1
        piece_counts = token_counts // window + 1
        doc_indices = lengths_to_row_indices(piece_counts)
        starts = concat_ranges(0, piece_counts) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(token_ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers)
        return (
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            binary_ids,
        )

    return codec.map_encoded(
        docs,
        split_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, window: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    `pieces` must have `doc_id`, `start` and a `length` from 1 to `window`; other columns are passed through. Each
    sequence is contiguous from offset 0 and at most `window` tokens long. Sequence ids are unique but not consecutive.
    Ties in length are broken by `doc_id` and `start`, so if those columns uniquely identify each piece, the result
    does not depend on the input partitioning.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        table = pa.Table.from_struct_array(shard["row"])
        table = table.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "start")]
        )
        sequence_indices, offsets = _assign_sequence_offsets(
            table["length"].to_pylist(), window
        )
        table = table.append_column(
            "sequence_id", pa.array((key[0].as_py() << 32) + sequence_indices)
        )
        return table.append_column("offset", pa.array(offsets))

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    ).toNullable()
    return (
        _assign_shards(pieces, shard_pieces)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed_pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Build one training row per sequence with `sequence_id`, `n_tokens`, `piece_offsets` and the padded `ids`.

    Each sequence is padded to `window`, unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(
        token_ids,
        padded_length * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids.alias("ids"))


def pack_windows(lengths: Sequence[int], window: int) -> Iterator[Counter]:
    """Yield the piece counts by length for each window until all `lengths` are packed."""
    remaining_counts = Counter(lengths)
    available_lengths = sorted(remaining_counts)
    if (
        available_lengths
        and not 1 <= available_lengths[0] <= available_lengths[-1] <= window
    ):
        raise ValueError(f"Pieces must be from 1 to {window} long.")
    while available_lengths:
        longest = available_lengths[-1]
        remaining_counts[longest] -= 1
        selected_counts = _solve_subset_sum(
            available_lengths, remaining_counts, window - longest
        )
        remaining_counts.subtract(selected_counts)
        selected_counts[longest] += 1
        for length in selected_counts:
            if not remaining_counts[length]:
                del available_lengths[bisect_right(available_lengths, length) - 1]
        yield selected_counts


def _assign_shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Wrap each piece in a `row` struct and assign it a `shard` by hashing its id, start and length.

    A hot key, such as many pieces with a null id, would skew one shard. Pieces in a skewed shard are redistributed
    across all shards by row number. Row numbers are materialized, so they are stable across task retries.
    """
    numbered = pieces.select(
        row_as_struct(), monotonically_increasing_id().alias("row_no")
    )
    numbered, num_pieces = materialize_with_count(numbered, "pieces")
    num_shards = max(1, -(-num_pieces // shard_pieces))
    sharded = numbered.withColumn(
        "shard", pmod(xxhash64("row.doc_id", "row.start", "row.length"), num_shards)
    )
    shard_sizes = sharded.groupBy("shard").agg(count("*").alias("load"))
    skewed_shards = materialize(
        shard_sizes.filter(col("load") > 2 * shard_pieces + _HOT_KEY_PIECES),
        "swamped-shards",
    )
    shard = when(col("load").isNull(), col("shard")).otherwise(
        pmod(xxhash64("row_no"), num_shards)
    )
    return sharded.join(skewed_shards, "shard", "left").select(
        shard.alias("shard"), "row"
    )


def _solve_subset_sum(
    lengths: list[int], available_counts: Counter, capacity: int
) -> Counter:
    """Return the multiset of the sorted `lengths` with the largest sum that does not exceed `capacity`.

    Uses bitset dynamic programming: bit s of `reachable_sums` is set if some multiset sums to s. Pieces of each length
    are added in groups of 1, 2, 4 and so on (binary splitting). Longer pieces go first, which saves short ones for the
    windows that need them. Backtracking selects a group exactly when the sum was unreachable without it.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length, group_size = lengths[index], 1
        usable_count = min(available_counts[length], capacity // length)
        while usable_count:
            steps.append((length, group_size, reachable_sums))
            reachable_sums = (
                reachable_sums | reachable_sums << length * group_size
            ) & capacity_mask
            usable_count -= group_size
            group_size = min(2 * group_size, usable_count)
        if reachable_sums >> capacity:
            break
    selected_counts = Counter()
    target_sum = reachable_sums.bit_length() - 1
    for length, group_size, previous_sums in reversed(steps):
        if not previous_sums >> target_sum & 1:
            selected_counts[length] += group_size
            target_sum -= length * group_size
    return selected_counts


def _assign_sequence_offsets(lengths: list[int], window: int) -> np.ndarray:
    """Return the sequence index and offset of each piece. `lengths` must be sorted in ascending order."""
    next_index_by_length = {
        length: bisect_right(lengths, length - 1) for length in set(lengths)
    }
    assignments = np.zeros((2, len(lengths)), np.int64)
    for sequence_index, selected_counts in enumerate(pack_windows(lengths, window)):
        offset = 0
        for length in sorted(selected_counts.elements(), reverse=True):
            assignments[:, next_index_by_length[length]] = sequence_index, offset
            next_index_by_length[length] += 1
            offset += length
    return assignments
