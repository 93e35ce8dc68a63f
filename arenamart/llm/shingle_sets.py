"""Convert documents to sets of word shingles, sorted in a global order with the rarest shingles first."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arenamart.llm.arrays import sort_and_deduplicate_rows
from arenamart.llm.words import split_words
from arenamart.llm.workers import count_slots

_NUM_COUNTERS = 1 << 19

# Token bit layout, from most to least significant: shingle frequency level, word frequency level, shingle hash.
_HASH_BITS = 54
_WORD_LEVEL_BITS = 5
_SHINGLE_LEVEL_BITS = 4

# Tokens at or above this value belong to shingles whose counter is at least twice the mean.
FIRST_COMMON_TOKEN = 1 << (_HASH_BITS + _WORD_LEVEL_BITS)


@dataclass(frozen=True)
class TokenFrequencyOrder:
    """A global token order based on log-scaled shingle and word frequencies from a fixed number of hashed counters.

    A prefix filter is exact under any fixed order, and this one also makes it selective. Shingle frequency sorts
    boilerplate last. Ties are broken by word frequency, so shingles made of rare words come first.
    """

    width: int
    shingle_levels: np.ndarray
    word_levels: np.ndarray

    @classmethod
    def of_corpus(cls, texts: DataFrame, width: int) -> Self:
        def get_counter_indices(batch: pa.RecordBatch) -> np.ndarray:
            words = split_words(batch["text"])
            return np.concatenate(
                [
                    _counter_index(words.shingles(width)),
                    _NUM_COUNTERS + _counter_index(words.hashes),
                ]
            )

        counts = count_slots(
            texts.select("text"), get_counter_indices, 2 * _NUM_COUNTERS
        ).reshape(2, _NUM_COUNTERS)
        ratio_to_mean = counts / np.maximum(counts.mean(axis=1, keepdims=True), 1)
        levels = np.log2(np.maximum(ratio_to_mean, 1)).clip(
            max=(1 << _SHINGLE_LEVEL_BITS) - 1
        )
        return cls(width, *levels.astype(np.uint8))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct tokens as one flat array, along with the token count per text."""
        words = split_words(texts)
        hashes = words.shingles(self.width)
        word_levels = self.word_levels.take(_counter_index(words.hashes)).astype(
            np.int16
        )
        shingle_word_levels = words.fold_shingles(word_levels, self.width).clip(
            max=(1 << _WORD_LEVEL_BITS) - 1
        )
        levels = (
            self.shingle_levels.take(_counter_index(hashes)).astype(np.int64)
            << _WORD_LEVEL_BITS
            | shingle_word_levels
        )
        tokens = levels << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).view(
            np.int64
        )
        return sort_and_deduplicate_rows(tokens, words.shingle_counts(self.width))


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNTERS - 1)
