"""Two-stage suffix array construction and longest common prefix (LCP) computation.

See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (SPIRE 1999). Only S-type
suffixes (those smaller than their successor) are sorted by comparison. A single scan over the buckets then induces the
order of the remaining, L-type suffixes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from arenamart.llm.arrays import lengths_to_offsets, concat_ranges

_PAIRS_PER_CHUNK = 1024


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffix positions in the disjoint ranges given by `starts` and `counts` by their first `depth` bytes."""
    # The padding makes the suffix just past the data S-type, so the last suffixes of the data can be induced from it.
    text = np.concatenate([data, np.zeros(depth, np.uint8), np.ones(1, np.uint8)])
    is_s_type = _is_smaller_than_successor(text)
    is_requested, needs_sorting = np.zeros((2, len(text)), bool)
    is_requested[concat_ranges(starts, counts)] = True
    # An L-type suffix is induced from its successor, so extend each range to the next S-type suffix.
    (s_type_positions,) = is_s_type.nonzero()
    needs_sorting[
        concat_ranges(
            starts,
            s_type_positions[np.searchsorted(s_type_positions, starts + counts - 1)]
            - starts
            + 1,
        )
    ] = True

    sorted_s_type = _sort_directly(
        text, np.flatnonzero(needs_sorting & is_s_type), depth
    )
    suffix_array = _induced_sort(text, sorted_s_type, needs_sorting & ~is_s_type)
    return suffix_array[is_requested[suffix_array]]


def common_prefix_lengths(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each pair of adjacent suffixes, capped at `depth`. All must be at least that long."""
    prefixes = sliding_window_view(data, depth)
    lcp = np.empty(max(len(suffix_array) - 1, 0), np.int64)
    for chunk_start in range(0, len(lcp), _PAIRS_PER_CHUNK):
        chunk = prefixes[suffix_array[chunk_start : chunk_start + _PAIRS_PER_CHUNK + 1]]
        is_mismatch = chunk[1:] != chunk[:-1]
        first_mismatch = is_mismatch.argmax(axis=1)
        lcp[chunk_start : chunk_start + _PAIRS_PER_CHUNK] = np.where(
            (first_mismatch > 0) | is_mismatch[:, 0], first_mismatch, depth
        )
    return lcp


def _is_smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. Within a run of equal bytes, the type is determined by the run's end."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    (ties,) = (text[:-1] == text[1:]).nonzero()
    run_ends = ties[np.diff(ties, append=len(text) + 1) > 1] + 1
    is_s_type[ties] = is_s_type[run_ends[np.searchsorted(run_ends, ties, "right")]]
    return is_s_type


def _sort_directly(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    prefixes = np.ascontiguousarray(sliding_window_view(text, depth)[positions])
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(positions), [None, pa.py_buffer(prefixes)]
    )
    return positions[pc.sort_indices(keys).to_numpy()]


def _induced_sort(
    text: np.ndarray, sorted_s_type: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Place the sorted S-type suffixes at the end of each first-byte bucket, then induce the L-type ones before them."""
    s_type_counts = np.bincount(text[sorted_s_type], minlength=256)
    bucket_bounds = lengths_to_offsets(
        s_type_counts + np.bincount(text[is_l_type], minlength=256)
    )
    s_type_starts = bucket_bounds[1:] - s_type_counts
    suffix_array = np.empty(bucket_bounds[-1], np.int64)
    next_free = bucket_bounds[:-1].copy()
    suffix_array[concat_ranges(s_type_starts, s_type_counts)] = sorted_s_type

    for bucket in np.flatnonzero(np.diff(bucket_bounds)).tolist():
        scan_start = bucket_bounds[bucket]
        bucket_end = bucket_bounds[bucket + 1]
        while scan_start < bucket_end:
            scan_end = (
                next_free[bucket]
                if next_free[bucket] < s_type_starts[bucket]
                else bucket_end
            )
            predecessors = suffix_array[scan_start:scan_end] - 1
            predecessors = predecessors[is_l_type[predecessors]]
            first_bytes = text[predecessors]
            insert_counts = np.bincount(first_bytes, minlength=256)
            suffix_array[concat_ranges(next_free, insert_counts)] = predecessors[
                first_bytes.argsort(kind="stable")
            ]
            next_free += insert_counts
            scan_start = scan_end
    return suffix_array
