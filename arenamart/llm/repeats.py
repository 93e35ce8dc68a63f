"""Exact substring deduplication: remove every byte covered by a repeated window, using sharded suffix arrays.

The result matches Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022), without building
a suffix array of the whole corpus. A window's anchor is its minimizer, the smallest hash of its n-grams. Equal windows
have equal anchors, so only suffixes with the same anchor need to be sorted together. Consecutive windows with the same
anchor are shuffled as one fragment. A fragment whose anchor is unique contains no repeats, so its bytes are never
shuffled. Hashes are only used for partitioning: repeated windows are confirmed by comparing bytes.

A set of window start offsets is encoded as `edges`, the unordered start and end boundaries of its ranges. An offset is
in the set if an odd number of edges are at or before it, so a subset can be subtracted by appending its edges.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    first,
    flatten,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from arenamart.llm.arrays import (
    GOLDEN_GAMMA,
    chunk_by_weight,
    get_string_buffers,
    mix64,
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
    to_list_array,
)
from arenamart.llm.suffix_array import common_prefix_lengths, build_suffix_array
from arenamart.llm.tables import doc_id, text_or_empty, row_as_struct
from arenamart.llm.workers import (
    Columns,
    map_arrow_partitions,
    map_text_batches,
    iter_text_batches,
    iter_group_batches,
)
from arenamart.operators.joins import null_safe_join
from arenamart.operators.lookup import sparse_join
from arenamart.scratch import Materializer, materialize, workspace

# An anchor with more fragments than this is treated as skewed: it is sorted in shards of about this size, and the
# distinct windows of each shard are then repartitioned by their full content.
ANCHOR_FRAGMENTS = 512

_SUFFIX_BATCH_SIZE = 1 << 16
_WINDOW_BATCH_SIZE = 1 << 15
_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(string.whitespace.encode()))


def remove_repeats(
    docs: DataFrame, window: int, anchor_fragments: int = ANCHOR_FRAGMENTS
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` (`start`, `end`) and remaining bytes (`kept`).

    A byte is removed if it is covered by a substring of `window` UTF-8 bytes that also occurs elsewhere, in the same
    row or another. All occurrences are removed, including every copy of a duplicate row. Text that is null, empty or
    shorter than `window` has nothing removed. Rows with a null or duplicate id get no special handling.
    """
    with_spans = _with_repeat_spans(docs, doc_id(), window, anchor_fragments)
    remaining_bytes = coalesce(_combine_text_between_spans(b"".join, "binary"), "text")
    return with_spans.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def strip_repeats_from_text(
    docs: DataFrame,
    window: int,
    anchor_fragments: int = ANCHOR_FRAGMENTS,
    words: int | None = None,
) -> DataFrame:
    """Return `docs` with the spans found by `remove_repeats` removed from `text`.

    A multi-byte character split by a span is dropped entirely. If `words` is set, repeated runs of that many
    whitespace-delimited words are also removed, regardless of their byte length.
    """
    with_spans = _with_repeat_spans(
        docs, row_as_struct(), window, anchor_fragments, words
    )
    stripped = _combine_text_between_spans(
        lambda segments: "".join(
            segment.decode(errors="ignore") for segment in segments
        ),
        "string",
    )
    text = coalesce(stripped, "row.text")
    return with_spans.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_repeat_spans(
    docs: DataFrame,
    payload: Column,
    window: int,
    anchor_fragments: int,
    words: int | None = None,
) -> DataFrame:
    if window < 1:
        raise ValueError("The window must be at least one byte long.")
    if words is not None and words < 1:
        raise ValueError("A run must be at least one word long.")
    owner = struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "owner"
    )
    texts = docs.select(owner, text_or_empty().cast("binary").alias("text"), payload)
    with workspace(docs.sparkSession, "repeats") as store:
        repeated = _find_repeated_windows(
            texts.select("owner", "text"),
            window,
            -(-window // 4),
            anchor_fragments,
            store,
        )
        compute_spans = partial(_covered_spans, window=window)
        schema = _schema_with_owner(repeated, _SPANS_SCHEMA)
        spans = map_arrow_partitions(
            repeated, lambda batches: map(compute_spans, batches), schema
        )
        spans = spans.filter(size("spans") > 0)
        if words:
            spans = spans.union(
                _find_repeated_short_runs(
                    texts.select("owner", "text"), words, window, store
                )
            )
            spans = spans.groupBy("owner").agg(
                sort_array(flatten(collect_list("spans"))).alias("spans")
            )
        spans = materialize(spans, "repeated-spans")
    return sparse_join(texts, spans, ["owner"], "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _find_repeated_short_runs(
    texts: DataFrame, words: int, window: int, store: Materializer
) -> DataFrame:
    """Return the `spans` of repeated runs of `words` words that are shorter than `window`, matched by 128-bit digest.

    As with windows, unique runs are subtracted from the set of all runs, so duplicates only need to be counted.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_batches(batches):
            yield from _extract_short_runs(batch, words, window)

    runs = store(
        map_arrow_partitions(
            texts,
            extract_runs,
            _schema_with_owner(texts, "edges array<long>, digest binary, uses long"),
        ),
        "runs",
    )
    aggregations = F.sum("uses").alias("uses"), first(struct("owner", "edges")).alias(
        "place"
    )
    unique_runs = (
        runs.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(*aggregations)
        .filter(col("uses") == 1)
    )
    # Duplicate rows share an owner key, so deduplicate their edges to keep them from cancelling out.
    chains = runs.filter(col("digest").isNull()).select("owner", "edges").distinct()
    edges = chains.union(unique_runs.select("place.*"))
    repeated = edges.groupBy("owner").agg(
        sort_array(flatten(collect_list("edges"))).alias("edges")
    )
    spans = map_arrow_partitions(
        repeated,
        lambda batches: map(_short_run_spans, batches),
        _schema_with_owner(repeated, _SPANS_SCHEMA),
    )
    return spans.filter(size("spans") > 0)


def _extract_short_runs(
    batch: pa.RecordBatch, words: int, window: int
) -> Iterator[Columns]:
    """Yield the `edges` of each chain of overlapping short runs, then of each distinct run with `digest` and `uses`.

    An edge is the boundary between two runs, packed into 64 bits: the high half is the start of the later run and the
    low half is the end of the earlier one. At either end of a chain, both halves hold that end's offset.
    """
    data, offsets = get_string_buffers(batch["text"])
    # Pad each text with spaces so that words cannot span adjacent texts.
    data, offsets = (
        np.insert(data, offsets, ord(" ")),
        offsets + np.arange(len(offsets)) + 1,
    )
    word_bounds = np.flatnonzero(np.diff(_IS_WORD_BYTE[data])) + 1
    ends = word_bounds[2 * words - 1 :: 2]
    starts = word_bounds[::2][: len(ends)]
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    is_short = (ends - starts < window) & (ends < offsets[row_idx + 1])
    starts, ends, row_idx = starts[is_short], ends[is_short], row_idx[is_short]
    if not len(row_idx):
        return

    is_chain_start = np.append(True, starts[1:] > ends[:-1])
    is_chain_end = np.roll(is_chain_start, -1)
    starts = starts - offsets[row_idx]
    ends = ends - offsets[row_idx]
    start_edges = starts << 32 | np.where(is_chain_start, starts, np.roll(ends, 1))
    end_edges = np.where(is_chain_end, ends, np.roll(starts, -1)) << 32 | ends

    def build_edge_columns(first_runs: np.ndarray, last_runs: np.ndarray) -> Columns:
        edges = np.column_stack([start_edges[first_runs], end_edges[last_runs]])
        return batch["owner"].take(row_idx[first_runs]), to_list_array(
            edges.ravel(), np.full(len(edges), 2)
        )

    num_chains = np.count_nonzero(is_chain_start)
    yield *build_edge_columns(is_chain_start, is_chain_end), pa.nulls(
        num_chains, pa.binary()
    ), pa.nulls(num_chains, pa.int64())
    for chunk_start in range(0, len(row_idx), _WINDOW_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _WINDOW_BATCH_SIZE)
        runs = zip(
            starts[chunk] + offsets[row_idx[chunk]],
            ends[chunk] + offsets[row_idx[chunk]],
            strict=True,
        )
        digests = pa.array(
            [blake2b(data[start:end], digest_size=16).digest() for start, end in runs]
        )
        _, first_idx, counts = np.unique(
            digests.dictionary_encode().indices, return_index=True, return_counts=True
        )
        yield *build_edge_columns(
            chunk_start + first_idx, chunk_start + first_idx
        ), digests.take(first_idx), counts


def _short_run_spans(batch: pa.RecordBatch) -> Columns:
    """Convert the sorted `edges` of short runs to the byte spans those runs cover."""
    start_edges, end_edges = batch["edges"].flatten().to_numpy().reshape(-1, 2).T
    row_idx = lengths_to_row_indices(batch["edges"].value_lengths().to_numpy() // 2)
    starts, ends, row_idx = (
        column[start_edges < end_edges]
        for column in (start_edges >> 32, end_edges & 0xFFFFFFFF, row_idx)
    )
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return batch["owner"], to_list_array(
        spans, np.bincount(row_idx, minlength=len(batch))
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, gram: int, anchor_fragments: int, store: Materializer
) -> DataFrame:
    """Return the `edges` of the repeated windows of each candidate `owner`, using anchors of `gram` bytes."""
    unskewed, skewed = _find_shared_fragments(
        texts, window, gram, anchor_fragments, store
    )
    unskewed_fragments = _deduplicate_fragments(
        _cut(texts, unskewed, window).repartition("anchor")
    )
    edges = unskewed.union(skewed).select(
        "owner", concat("fragments.start", "fragments.end").alias("edges")
    )
    if not skewed.isEmpty():
        skewed_fragments = _deduplicate_fragments(_cut(texts, skewed, window))
        if gram < window:
            edges = edges.union(
                _find_unique_windows_skewed(
                    store(skewed_fragments, "crowded"), window, anchor_fragments, store
                )
            )
        else:
            edges = edges.union(
                _find_unique_windows(skewed_fragments.repartition("anchor"), window)
            )
    edges = edges.union(_find_unique_windows(unskewed_fragments, window))
    return edges.groupBy("owner").agg(
        sort_array(flatten(collect_list("edges"))).alias("edges")
    )


def _find_shared_fragments(
    texts: DataFrame, window: int, gram: int, anchor_fragments: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each owner's `fragments` whose anchor occurs more than once, split into (unskewed, skewed) anchors."""
    schema = _schema_with_owner(
        texts, "anchor long, start int, end int, recurs boolean"
    )
    eligible_texts = texts.filter(length("text") >= window)
    fragments = store(
        map_text_batches(
            eligible_texts,
            partial(_extract_fragments, window=window, gram=gram),
            schema,
        ),
        "fragments",
    )
    anchor_counts = fragments.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("uses")
    )
    anchors = anchor_counts.filter(col("uses") > 1).select(
        "anchor", (col("uses") > anchor_fragments).alias("is_crowded")
    )
    fragment_set = collect_set(struct("anchor", "start", "end")).alias("fragments")
    shared = store(
        null_safe_join(fragments, anchors, ["anchor"])
        .groupBy("owner", "is_crowded")
        .agg(fragment_set),
        "shared",
    )
    return shared.filter(~col("is_crowded")), shared.filter("is_crowded")


def _cut(texts: DataFrame, listed: DataFrame, window: int) -> DataFrame:
    """Extract the bytes of each fragment in `listed`, with its `anchor` and source location (`place`)."""

    def slice_fragments(batch: pa.RecordBatch) -> Columns:
        data, offsets = get_string_buffers(batch["text"])
        row_idx = lengths_to_row_indices(batch["fragments"].value_lengths().to_numpy())
        anchor, start, end = (
            field.to_numpy() for field in batch["fragments"].flatten().flatten()
        )
        bounds = zip(
            (offsets[row_idx] + start).tolist(),
            (offsets[row_idx] + end + window - 1).tolist(),
            strict=True,
        )
        content = data.tobytes()
        return (
            batch["owner"].take(row_idx),
            anchor,
            start,
            [content[byte_start:byte_end] for byte_start, byte_end in bounds],
        )

    schema = _schema_with_owner(texts, "anchor long, start int, text binary")
    fragments = map_text_batches(
        sparse_join(texts, listed, ["owner"]), slice_fragments, schema
    )
    return fragments.select("anchor", "text", struct("owner", "start").alias("place"))


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Collapse identical fragments so they are sorted once. A null `place` marks all their windows as repeated."""
    place_if_unique = when(count("*") == 1, first("place"))
    return fragments.groupBy("anchor", "text").agg(place_if_unique.alias("place"))


def _find_unique_windows(fragments: DataFrame, window: int) -> DataFrame:
    """Return the `edges` of the windows that occur exactly once. `fragments` must be partitioned by anchor."""
    schema = _schema_with_owner(fragments.select("place.owner"), "edges array<int>")
    return _map_groups(fragments, "anchor", _unique_window_edges, window, schema)


def _deduplicate_within_shards(
    fragments: DataFrame, window: int, anchor_fragments: int
) -> DataFrame:
    """Salt skewed anchors into shards of about `anchor_fragments` fragments and deduplicate the windows in each shard.

    `fragments` should be materialized. Copies of a common passage differ only in their surrounding text, so sorting
    each shard collapses their shared windows, which would otherwise be shuffled individually for every copy.
    """
    shard_counts = fragments.groupBy("anchor").agg(
        ceil(count("*") / max(anchor_fragments, 1)).alias("shards")
    )
    shard = xxhash64("anchor", pmod(xxhash64("text"), col("shards"))).alias("shard")
    sharded = (
        null_safe_join(fragments, shard_counts, ["anchor"])
        .select(*fragments.columns, shard)
        .repartition("shard")
    )
    return _deduplicate_fragments(
        _map_groups(
            sharded,
            "shard",
            _deduplicate_windows,
            window,
            fragments.schema.toNullable(),
        )
    )


def _map_groups(
    fragments: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, int], Columns],
    window: int,
    schema: StructType,
) -> DataFrame:
    """Apply `func` to fragments partitioned by `key`, in chunks sized for one suffix sort that never split a group."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_group_batches(batches, [key], _SUFFIX_BATCH_SIZE):
            group_bounds = np.append(
                np.flatnonzero(run_start_mask(batch[key].to_numpy())), len(batch)
            )
            suffix_counts = np.diff(
                get_string_buffers(batch["text"])[1][group_bounds]
                - group_bounds * (window - 1)
            )
            for chunk in chunk_by_weight(suffix_counts, _SUFFIX_BATCH_SIZE):
                yield func(
                    batch[group_bounds[chunk.start] : group_bounds[chunk.stop]], window
                )

    return map_arrow_partitions(
        fragments.sortWithinPartitions(key), process_partition, schema
    )


def _find_unique_windows_skewed(
    fragments: DataFrame, window: int, anchor_fragments: int, store: Materializer
) -> DataFrame:
    """Find the unique windows of skewed anchors: deduplicate per shard, then rerun with whole windows as anchors."""
    fragments = store(
        _deduplicate_within_shards(fragments, window, anchor_fragments), "thinned"
    )
    owner = struct(
        "place", when(col("place").isNull(), sha2("text", 256)).alias("digest")
    ).alias("owner")
    repeated = _find_repeated_windows(
        fragments.select(owner, "text"), window, window, anchor_fragments, store
    )
    all_windows = fragments.select(
        "place", array(lit(0), length("text") - window + 1).alias("edges")
    )
    unique_windows = all_windows.union(repeated.select("owner.place", "edges")).filter(
        col("place").isNotNull()
    )
    return unique_windows.select(
        "place.owner",
        transform("edges", lambda edge: edge + col("place.start")).alias("edges"),
    )


def _extract_fragments(batch: pa.RecordBatch, window: int, gram: int) -> Columns:
    """Split texts into runs of at most `window` windows with the same anchor, flagging those where it `recurs`."""
    data, offsets = get_string_buffers(batch["text"])
    anchors = np.empty(len(data) - window + 1, np.uint64)
    starts_with_anchor = np.empty(len(data) - window + 1, bool)
    for chunk_start in range(0, len(anchors), _WINDOW_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _WINDOW_BATCH_SIZE)
        hashes = _rolling_reduce(
            data[chunk_start : chunk.stop + window - 1].astype(np.uint64),
            gram,
            _hash_pair,
        )
        anchors[chunk] = _rolling_reduce(hashes, window - gram + 1, np.minimum)
        starts_with_anchor[chunk] = hashes[: len(anchors[chunk])] == anchors[chunk]

    is_run_start = run_start_mask(anchors)
    # If the anchor slides out of the window and the minimum hash is unchanged, the anchor must occur a second time.
    recurrences = np.flatnonzero(starts_with_anchor[:-1] & ~is_run_start[1:])
    text_ends = offsets[1:] - window + 1
    is_run_start[offsets[:-1]] = is_run_start[text_ends[:-1]] = True
    (starts,) = is_run_start.nonzero()
    ends = np.append(starts[1:], len(anchors))
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    fragment_counts = np.where(
        starts < text_ends[row_idx], -((starts - ends) // window), 0
    )
    run_idx = lengths_to_row_indices(fragment_counts)
    starts = starts[run_idx] + concat_ranges(0, fragment_counts) * window
    row_idx = row_idx[run_idx]
    ends = np.minimum(starts + window, ends[run_idx])
    recurs = np.searchsorted(recurrences, ends - 1) > np.searchsorted(
        recurrences, starts
    )
    anchor = mix64(anchors[starts]).view(np.int64)
    return (
        batch["owner"].take(row_idx),
        anchor,
        starts - offsets[row_idx],
        ends - offsets[row_idx],
        recurs,
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left >> np.uint64(29)
    hashes ^= left
    hashes *= GOLDEN_GAMMA
    hashes += right
    return hashes


def _sort_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' suffix array and a mask of the boundaries between distinct windows, including both ends."""
    suffix_array = build_suffix_array(
        data, offsets[:-1], np.diff(offsets) - window + 1, window
    )
    return suffix_array, np.concatenate(
        [[True], common_prefix_lengths(data, suffix_array, window) < window, [True]]
    )


def _deduplicate_windows(fragments: pa.RecordBatch, window: int) -> Columns:
    """Split fragments into segments that contain each distinct window once. Repeated segments get a null `place`."""
    data, offsets = get_string_buffers(fragments["text"])
    suffix_array, is_boundary = _sort_windows(data, offsets, window)
    (group_bounds,) = is_boundary.nonzero()
    # Keep the first occurrence of each window so that consecutive windows stay in one segment.
    occurrences = np.zeros(len(data), np.int8)
    occurrences[np.minimum.reduceat(suffix_array, group_bounds[:-1])] = np.minimum(
        np.diff(group_bounds), 2
    )

    # A window of two or more bytes cannot start at a fragment's last byte, so segments never span fragments.
    (edges,) = run_start_mask(occurrences).nonzero()
    is_segment = occurrences[edges[:-1]] > 0
    starts = edges[:-1][is_segment]
    ends = edges[1:][is_segment] + window - 1
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    texts = [
        data[start:end].tobytes()
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]

    locations = fragments["place"].take(row_idx)
    owner, start = locations.flatten()
    start = pa.array(
        start.fill_null(0).to_numpy() + starts - offsets[row_idx], pa.int32()
    )
    is_repeated = pa.array(
        (occurrences[starts] > 1) | locations.is_null().to_numpy(zero_copy_only=False)
    )
    locations = pa.StructArray.from_arrays(
        [owner, start], ["owner", "start"], mask=is_repeated
    )
    return fragments["anchor"].take(row_idx), texts, locations


def _unique_window_edges(fragments: pa.RecordBatch, window: int) -> Columns:
    """Return the edges of windows that share fewer than `window` leading bytes with both suffix array neighbours."""
    data, offsets = get_string_buffers(fragments["text"])
    suffix_array, is_boundary = _sort_windows(data, offsets, window)
    is_unique = np.zeros(len(data), bool)
    is_unique[suffix_array] = is_boundary[:-1] & is_boundary[1:]

    # Insert a separator after each fragment so that ranges never span fragments.
    edges = np.flatnonzero(
        np.diff(np.insert(is_unique, offsets[1:], False), prepend=False)
    )
    offsets = offsets + np.arange(len(offsets))
    edge_counts = np.diff(np.searchsorted(edges, offsets))
    owner, start = fragments["place"].flatten()
    edges += np.repeat(start.fill_null(0).to_numpy() - offsets[:-1], edge_counts)
    has_unique_windows = (edge_counts > 0) & fragments["place"].is_valid().to_numpy(
        zero_copy_only=False
    )
    return owner.filter(has_unique_windows), to_list_array(edges, edge_counts).filter(
        has_unique_windows
    )


def _covered_spans(batch: pa.RecordBatch, window: int) -> Columns:
    """Convert sorted window `edges` to byte spans, merging spans that overlap or touch."""
    starts, ends = batch["edges"].flatten().to_numpy().reshape(-1, 2).T
    row_idx = lengths_to_row_indices(batch["edges"].value_lengths().to_numpy() // 2)
    starts, ends, row_idx = (
        column[starts < ends] for column in (starts, ends + window - 1, row_idx)
    )
    is_span_start = run_start_mask(row_idx)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], ends[np.roll(is_span_start, -1)]], ["start", "end"]
    )
    return batch["owner"], to_list_array(
        spans, np.bincount(row_idx[is_span_start], minlength=len(batch))
    )


def _combine_text_between_spans(
    join_segments: Callable[[Iterable[bytes]], bytes | str], result_type: str
) -> Column:
    """Join the segments of `text` outside its sorted, possibly overlapping `spans`. Null if there are no spans."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes | str:
        starts = accumulate((span["end"] for span in spans), max, initial=0)
        ends = [*(span["start"] for span in spans), len(text)]
        return join_segments(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )

    @arrow_udf(result_type)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [
                remove_spans(text, row_spans) if row_spans else None
                for text, row_spans in rows
            ],
            result_type,
        )

    return remove_spans_udf(when(size("spans") > 0, col("text")), "spans")


def _schema_with_owner(rows: DataFrame, columns_ddl: str) -> StructType:
    """Build a nullable schema from the `owner` field of `rows` followed by the fields in `columns_ddl`."""
    return StructType(
        [rows.schema["owner"], *StructType.fromDDL(columns_ddl)]
    ).toNullable()
