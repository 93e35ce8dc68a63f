"""Document quality scoring with a factorisation machine over hashed words, text statistics and metadata.

Low-rank feature interactions let the effect of one feature depend on another. For example, having few distinct words
can penalise a long text without penalising a short one.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from arenamart.llm.arrays import (
    from_lists,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    sort_and_deduplicate_rows,
    to_list_array,
)
from arenamart.llm.factorisation_machine import FactorisationMachine, SparseRows
from arenamart.llm.labels import sigmoid, sample_training_labels
from arenamart.llm.tables import doc_id, text_or_empty, row_as_struct
from arenamart.llm.words import PUNCTUATION_TABLE, TokenizedTexts, split_words
from arenamart.llm.workers import Columns, map_text_batches, release_free_memory

# Maximum number of labelled documents used for training, sampled by a hash of their ids.
MAX_TRAINING_ROWS = 10_000

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,",
    "!?",
    "|#$%&*+<=>@\\^_`{}~",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

# Feature vector layout: statistics (the first is a constant bias term), word buckets, then metadata buckets.
_NUM_STATISTICS = 9 + len(_BYTE_CLASSES)
_NUM_WORD_BUCKETS = 4096
_NUM_METADATA_BUCKETS = 256

# Regularization strength for each feature group, relative to the loss summed over all examples.
_REGULARIZATION_WEIGHTS = np.repeat(
    [0.1, 3.0, 3.0], [_NUM_STATISTICS, _NUM_WORD_BUCKETS, _NUM_METADATA_BUCKETS]
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted `machine`, its `metadata` expressions, and the mean (`centre`) and scale (`spread`) of the statistics."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: Sequence[Column]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        training_rows: int = MAX_TRAINING_ROWS,
        rank: int = 4,
        steps: int = 800,
    ) -> Self:
        """Train on at most `training_rows` labelled documents, where a `label` of 1 means good quality.

        `metadata` holds categorical column expressions over `docs`; null is treated as its own category. With no
        training examples, every score is 0.5.
        """

        def featurize_batch(batch: pa.RecordBatch) -> Columns:
            features, values, lengths = _extract_features(batch)
            return (
                batch["doc_id"],
                batch["label"],
                to_list_array(features, lengths),
                to_list_array(values, lengths),
            )

        schema = "doc_id long, label int, features array<short>, values array<float>"
        sampled_labels = sample_training_labels(labels, docs, training_rows)
        features_df = map_text_batches(
            _select_model_inputs(docs, metadata).join(sampled_labels, "doc_id"),
            featurize_batch,
            schema,
        )
        examples = features_df.groupBy("doc_id").agg(
            F.max(struct("label", "features", "values")).alias("example")
        )
        machine, mean, scale = _fit_model(
            *_collect_training_data(examples), rank, steps
        )
        release_free_memory()
        return cls(machine, mean, scale, tuple(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for every row, regardless of id. Null text is scored as empty."""
        return self._scored(_select_model_inputs(docs, self.metadata), "doc_id")

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter `docs` to the rows that score at least `min_score`, leaving their columns unchanged."""
        scored = self._scored(
            _select_model_inputs(docs, self.metadata, row_as_struct()), "row"
        )
        return scored.filter(col("score") >= min_score).select("row.*")

    def _scored(self, inputs: DataFrame, passthrough_col: str) -> DataFrame:
        machine = self.machine
        mean = self.centre
        scale = self.spread

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return batch[passthrough_col], sigmoid(
                machine.log_odds(
                    _standardise_features(_extract_features(batch), mean, scale)
                )
            )

        return map_text_batches(
            inputs,
            score_batch,
            inputs.select(passthrough_col, lit(0.0).alias("score")).schema,
        )


def _select_model_inputs(
    docs: DataFrame, metadata: Sequence[Column], *passthrough_cols: Column
) -> DataFrame:
    buckets = (
        pmod(xxhash64(lit(index), column), _NUM_METADATA_BUCKETS)
        for index, column in enumerate(metadata)
    )
    hashed_metadata = array_distinct(array(*buckets).cast("array<int>")).alias(
        "metadata"
    )
    return docs.select(
        doc_id(), text_or_empty().alias("text"), hashed_metadata, *passthrough_cols
    )


def _collect_training_data(examples: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the training features and labels to the driver, ordered by `doc_id`."""
    table = examples.orderBy("doc_id").select("example.*").toArrow()
    features, lengths = from_lists(table["features"].combine_chunks())
    values, _ = from_lists(table["values"].combine_chunks())
    return SparseRows(features, values, lengths), table["label"].to_numpy().copy()


def _fit_model(
    rows: SparseRows, labels: np.ndarray, rank: int, steps: int
) -> tuple[FactorisationMachine, np.ndarray, np.ndarray]:
    """Fit the factorisation machine and return it with the mean and scale used to standardise the statistics."""
    mean = np.zeros(_NUM_STATISTICS)
    scale = np.ones(_NUM_STATISTICS)
    if len(labels):
        statistics = rows.values[rows.features < _NUM_STATISTICS].reshape(
            -1, _NUM_STATISTICS
        )[:, 1:]
        mean[1:], scale[1:] = statistics.mean(axis=0), statistics.std(axis=0) + 0.02
    penalties = _REGULARIZATION_WEIGHTS / max(len(labels), 1)
    return (
        FactorisationMachine.fit(
            _standardise_features(rows, mean, scale), labels, penalties, rank, steps
        ),
        mean,
        scale,
    )


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Build each document's sparse feature vector. A word bucket's value is the square root of its term frequency."""
    words = split_words(batch["text"], PUNCTUATION_TABLE)
    num_docs = len(batch)
    buckets = words.hashes.view(np.int64) & (_NUM_WORD_BUCKETS - 1)
    doc_bucket_keys, term_counts = np.unique(
        lengths_to_row_indices(words.counts) * _NUM_WORD_BUCKETS + buckets,
        return_counts=True,
    )
    doc_indices, buckets = np.divmod(doc_bucket_keys, _NUM_WORD_BUCKETS)
    term_freqs = term_counts / words.counts[doc_indices]
    max_term_freq = np.zeros(num_docs)
    np.maximum.at(max_term_freq, doc_indices, term_freqs)
    statistics = np.column_stack(
        [
            np.ones(num_docs),
            max_term_freq,
            *_compute_word_statistics(words),
            _compute_byte_class_features(batch["text"]),
        ]
    )
    categories, category_counts = from_lists(batch["metadata"])
    return _hstack_features(
        SparseRows(
            np.tile(np.arange(_NUM_STATISTICS), num_docs),
            statistics.ravel(),
            np.full(num_docs, _NUM_STATISTICS),
        ),
        SparseRows(
            _NUM_STATISTICS + buckets,
            np.sqrt(term_freqs),
            np.bincount(doc_indices, minlength=num_docs),
        ),
        SparseRows(
            _NUM_STATISTICS + _NUM_WORD_BUCKETS + categories,
            np.ones(len(categories)),
            category_counts,
        ),
    )


def _compute_word_statistics(words: TokenizedTexts) -> list[np.ndarray]:
    """Compute two document length features, two word length features, and word, adjacent-word and trigram repetition."""
    word_counts = np.maximum(words.counts, 1)
    offsets = lengths_to_offsets(words.counts)
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[offsets[:-1][words.counts > 0]] = False

    def mean_per_doc(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[offsets]) / word_counts

    def distinct_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.maximum(sort_and_deduplicate_rows(hashes, counts)[1], 1) / np.maximum(
            counts, 1
        )

    return [
        np.log(word_counts),
        word_counts**-0.5,
        np.log1p(mean_per_doc(words.lengths)),
        mean_per_doc(words.lengths <= 3),
        distinct_ratio(words.hashes, words.counts),
        mean_per_doc(repeats_previous),
        distinct_ratio(words.shingles(3), words.shingle_counts(3)),
    ]


def _compute_byte_class_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of the fraction of each text's bytes that fall in each of the `_BYTE_CLASSES`."""
    data, offsets = get_string_buffers(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    positions_by_class = (
        np.flatnonzero(class_ids == index + 1) for index in range(len(_BYTE_CLASSES))
    )
    counts = np.column_stack(
        [
            np.diff(np.searchsorted(positions, offsets))
            for positions in positions_by_class
        ]
    )
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _hstack_features(*blocks: SparseRows) -> SparseRows:
    lengths = sum(block.lengths for block in blocks)
    features = np.empty(lengths.sum(), np.int16)
    values = np.empty(lengths.sum(), np.float32)
    starts = lengths_to_offsets(lengths)[:-1]
    for block in blocks:
        indices = concat_ranges(starts, block.lengths)
        features[indices], values[indices] = block.features, block.values
        starts = starts + block.lengths
    return SparseRows(features, values, lengths)


def _standardise_features(
    rows: SparseRows, mean: np.ndarray, scale: np.ndarray
) -> SparseRows:
    """Standardise the statistics and apply arcsinh, so that an outlier cannot dominate the other features."""
    values = rows.values.astype(np.float64)
    is_statistic = rows.features < _NUM_STATISTICS
    values[is_statistic] = np.arcsinh(
        (values[is_statistic].reshape(-1, _NUM_STATISTICS) - mean) / scale
    ).ravel()
    return rows._replace(values=values)
