"""Vectorized tokenization of text batches into words, represented as 64-bit hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from arenamart.llm.arrays import (
    GOLDEN_GAMMA,
    get_string_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and replaces `separators` with spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class TokenizedTexts:
    """The `hashes` and byte `lengths` of all words, in order, and the `counts` of words in each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def shingle_counts(self, width: int) -> np.ndarray:
        """Return the number of `width`-word shingles per text. A non-empty text with fewer words has one shingle."""
        return np.maximum(self.counts - width + 1, self.counts > 0)

    def shingles(self, width: int) -> np.ndarray:
        """Return the hash of each `width`-word shingle."""
        return mix64(self.fold_shingles(self.hashes, width, GOLDEN_GAMMA))

    def fold_shingles(
        self, values: np.ndarray, width: int, base: int = 1
    ) -> np.ndarray:
        """Combine each shingle's per-word `values` as a polynomial in `base`. The default base gives their sum."""
        starts = lengths_to_offsets(self.counts + width - 1)
        padded = np.zeros(starts[-1] + width, values.dtype)
        padded[concat_ranges(starts[:-1], self.counts)] = values
        acc = padded[: starts[-1]].copy()
        for shift in range(1, width):
            acc *= base
            acc += padded[shift : starts[-1] + shift]
        return acc[concat_ranges(starts[:-1], self.shingle_counts(width))]


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
) -> TokenizedTexts:
    """Split `texts` into words, lowercasing A-Z. The array must not contain nulls."""
    data, offsets = get_string_buffers(texts)
    normalized = (
        np.insert(data, offsets[:-1], _SPACE_BYTE)
        .tobytes()
        .translate(translation_table)
        + b" " * 8
    )
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return TokenizedTexts(_hash_words(normalized, starts, lengths), lengths, counts)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time. `data` must have at least seven bytes of padding after the last word."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    (long_words,) = (lengths > 8).nonzero()
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunk_counts)
    offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = windows[starts[word_indices] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[word_indices] - offsets, mode="clip"
    )
    np.add.at(hashes, word_indices, mix64(mix64(chunks) + offsets.astype(np.uint64)))
    return mix64(hashes)
