"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic documents respectively.

The raw score of a text is its per-word log-likelihood ratio between the two models. Toxic examples are scarce, so
estimates for rare n-grams are noisy. The models therefore share statistics in two ways. First, both back off to the
continuation counts of all examples. Second, each n-gram (a word or a two-word phrase) has a weight that grows with its
G statistic: the lower the weight, the more both models are shrunk towards their mean. N-grams that are about equally
common in both classes have zero weight and are mapped to a single out-of-vocabulary (OOV) token.

The vocabulary size and the number of bigrams are unbounded, so the models grow with the training set. They are stored
as Spark tables and joined to the bigram counts of each text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    bit_or,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
)

from arenamart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    sort_and_deduplicate_rows,
    run_start_mask,
)
from arenamart.llm.kneser_ney import KneserNey
from arenamart.llm.labels import sigmoid, filter_valid_labels
from arenamart.llm.tables import select_texts
from arenamart.llm.words import PUNCTUATION_TABLE, TokenizedTexts, split_words
from arenamart.llm.workers import (
    Columns,
    map_arrow_partitions,
    map_text_batches,
    iter_text_batches,
)
from arenamart.operators.joins import null_safe_join
from arenamart.operators.lookup import (
    filter_definite_misses,
    filter_possible_matches,
    sparse_join,
)
from arenamart.scratch import Materializer, materialize, release_shuffles, workspace

# G statistics at which a word and a phrase reach about 50% confidence. Phrases need a higher threshold because there
# are many more of them, and so more chance correlations.
WORD_EVIDENCE, PHRASE_EVIDENCE = 10.0, 15.0

# Ratio of per-class document frequencies above which an n-gram gets a non-zero weight. Without this minimum effect
# size, even a tiny difference would be significant given enough examples.
MIN_LIFT = 2.0

# Size in bytes of the broadcast Bloom filter. A smaller one sends more words to the join but does not affect scores.
BLOOM_FILTER_SLOTS = 1 << 22

# Token shared by all out-of-vocabulary words.
_OOV_HASH = 0

_CLASSES = ("ordinary", "toxic")
_COUNT_BATCH_BYTES = 4 << 20
_RATIO_STEPS = 1000
_FILTERED_COLUMNS = ["first", "second", "phrase"]
_BLOOM_FILTER_PROBES = 4


@dataclass(frozen=True)
class Vocabulary:
    """The n-grams known to the models.

    `symbols` holds the hash (`word`) and `weight` of each n-gram, and `phrases` is its subset of two-word phrases.
    `sieve` is a Bloom filter that keeps most OOV n-grams out of the join.
    """

    symbols: DataFrame
    phrases: DataFrame
    sieve: Broadcast

    @classmethod
    def of(cls, ngram_weights: DataFrame, sieve_slots: int) -> Self:
        spark = ngram_weights.sparkSession
        oov_row = spark.range(_OOV_HASH, _OOV_HASH + 1, 1, 1).select(
            "id", lit(0.0), lit(False)
        )
        symbols = materialize(ngram_weights.union(oov_row), "symbols")
        phrases = materialize(symbols.filter("is_phrase"), "phrases")

        def compute_filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield _bloom_filter_bits(batch["word"].to_numpy(), sieve_slots)

        bits = map_arrow_partitions(
            symbols.select("word"), compute_filter_bits, "slot long, bits long"
        )
        bits = bits.groupBy("slot").agg(bit_or("bits")).toArrow()
        bloom_filter = np.zeros(sieve_slots, np.uint8)
        bloom_filter[bits[0].to_numpy()] = bits[1].to_numpy()
        return cls(symbols, phrases, spark.sparkContext.broadcast(bloom_filter))

    def sift(
        self,
        texts: DataFrame,
        passthrough_col: str,
        store: Materializer,
        for_training: bool = False,
    ) -> DataFrame:
        """Count the occurrences (`uses`) of each (`first`, `second`, `phrase`) word pair in each row's `text`.

        N-grams rejected by the Bloom filter are mapped to OOV. The result is materialized to stabilize `row_no`,
        which distinguishes duplicate rows.
        """
        bloom_filter = self.sieve

        def count_pairs(batch: pa.RecordBatch) -> Columns:
            row_indices, *pairs = _count_word_pairs(
                _tokenize(batch["text"]), bloom_filter.value, for_training
            )
            return (
                batch[passthrough_col].take(row_indices),
                batch["row_no"].take(row_indices),
                *pairs,
            )

        numbered = texts.select(
            col(passthrough_col).cast("long"),
            monotonically_increasing_id().alias("row_no"),
            "text",
        )
        schema = f"{passthrough_col} long, row_no long, first long, second long, phrase long, uses long"
        return store(map_text_batches(numbered, count_pairs, schema), "word-pairs")

    def resolve(self, pairs: DataFrame) -> DataFrame:
        """Add the vocabulary tokens `previous` and `word` to `pairs`, with `previous_weight` and `word_weight`.

        Bloom filter false positives are mapped to OOV. A phrase replaces its two words if its weight exceeds both.
        """
        joined = pairs
        for name, lookup in zip(
            _FILTERED_COLUMNS, (self.symbols, self.symbols, self.phrases), strict=True
        ):
            lookup = lookup.select(
                col("word").alias(name), col("weight").alias(f"{name}_weight")
            )
            joined = null_safe_join(joined, lookup, [name], "left").fillna(
                0.0, [f"{name}_weight"]
            )
        first_weight, second_weight, phrase_weight = (
            col(f"{name}_weight") for name in _FILTERED_COLUMNS
        )
        is_phrase = phrase_weight > greatest(first_weight, second_weight)
        return joined.select(
            *pairs.columns,
            when(~is_phrase & (first_weight > 0), col("first"))
            .otherwise(_OOV_HASH)
            .alias("previous"),
            when(is_phrase, col("phrase"))
            .when(second_weight > 0, col("second"))
            .otherwise(_OOV_HASH)
            .alias("word"),
            when(is_phrase, 0.0).otherwise(first_weight).alias("previous_weight"),
            when(is_phrase, phrase_weight)
            .otherwise(second_weight)
            .alias("word_weight"),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class bigram `models` over a shared `vocabulary`, with a logistic calibration from log ratio to probability."""

    vocabulary: Vocabulary
    models: KneserNey
    intercept: float = 0.0
    slope: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        min_lift: float = MIN_LIFT,
        sieve_slots: int = BLOOM_FILTER_SLOTS,
    ) -> Self:
        """Train on all documents that have a `label`, where 1 means toxic.

        Texts are deduplicated per label. If either class has no examples, every text gets the same score: the smoothed
        fraction of toxic examples.
        """
        with workspace(docs.sparkSession, "toxicity") as store:
            with workspace(docs.sparkSession, "labelled") as temp_store:
                labelled = sparse_join(
                    _select_valid_texts(docs),
                    temp_store(filter_valid_labels(labels), "labels"),
                    ["doc_id"],
                )
                examples = store(
                    _deduplicate_examples(labelled, temp_store), "examples"
                )
            release_shuffles(docs.sparkSession)
            vocabulary = Vocabulary.of(
                _compute_ngram_weights(examples, min_lift), sieve_slots
            )
            release_shuffles(docs.sparkSession)
            pairs = vocabulary.sift(examples, "label", store, for_training=True)
            models = KneserNey.estimate(
                _count_bigrams(pairs, vocabulary), vocabulary.symbols, _CLASSES
            )
            return cls(vocabulary, models)._calibrated(pairs, store)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the mean `log_ratio` and a `score` from 0 to 1 for every row, even if ids are not unique.

        A text without words, including a null text, is treated as a single OOV word.
        """
        pairs = self.vocabulary.sift(_select_valid_texts(docs), "doc_id", materialize)
        log_odds = self.intercept + self.slope * _signed_log_scale(col("log_ratio"))
        return self._mean_log_ratios(pairs, "doc_id", materialize).withColumn(
            "score", 1 / (1 + exp(-log_odds))
        )

    def _mean_log_ratios(
        self, pairs: DataFrame, passthrough_col: str, store: Materializer
    ) -> DataFrame:
        """Compute the mean log-likelihood ratio of each text, looking up each distinct pair in the models only once."""
        is_oov = (col("second") == _OOV_HASH) & (col("phrase") == _OOV_HASH)
        candidates = pairs.filter(~is_oov)
        release_shuffles(pairs.sparkSession)
        ratios = store(
            self._log_ratios(candidates.select(_FILTERED_COLUMNS).distinct()), "ratios"
        )
        release_shuffles(pairs.sparkSession)
        scored = null_safe_join(
            candidates.drop(passthrough_col), ratios.hint("merge"), _FILTERED_COLUMNS
        )
        # Every text has an OOV row, which only contributes to its word count and supplies the passthrough column.
        scored = scored.unionByName(
            pairs.filter(is_oov).withColumn("ratio", lit(0.0)), allowMissingColumns=True
        )
        mean = F.sum(col("uses") * col("ratio")) / F.sum("uses")
        return (
            scored.groupBy("row_no")
            .agg(F.max(passthrough_col).alias(passthrough_col), mean.alias("log_ratio"))
            .drop("row_no")
        )

    def _log_ratios(self, pairs: DataFrame) -> DataFrame:
        """Add the log-likelihood `ratio` to `pairs`, after shrinkage.

        A low-weight context is shrunk towards the OOV context, and a low-weight word's likelihoods towards their mean.
        """

        def shrink(estimate: Column, target: Column, weight_col: str) -> Column:
            return col(weight_col) * estimate + (1 - col(weight_col)) * target

        baseline = self.vocabulary.symbols.select(
            lit(_OOV_HASH).cast("long").alias("previous"), "word"
        )
        baseline = self.models.probabilities(baseline).select(
            "word", struct(*_CLASSES).alias("alone")
        )
        joined = null_safe_join(
            self.models.probabilities(self.vocabulary.resolve(pairs)),
            baseline.hint("merge"),
            ["word"],
        )
        likelihoods = [
            shrink(col(name), col("alone")[name], "previous_weight")
            for name in _CLASSES
        ]
        ordinary, toxic = (
            shrink(likelihood, sum(likelihoods) / 2, "word_weight")
            for likelihood in likelihoods
        )
        return joined.select(*pairs.columns, log(toxic / ordinary).alias("ratio"))

    def _calibrated(self, pairs: DataFrame, store: Materializer) -> Self:
        """Fit the logistic calibration to a histogram of the training log ratios. Log scaling bounds the bin count."""
        bin_col = F.round(_signed_log_scale(col("log_ratio")) * _RATIO_STEPS).alias(
            "step"
        )
        histogram = (
            self._mean_log_ratios(pairs, "label", store)
            .groupBy("label", bin_col)
            .count()
            .toArrow()
        )
        labels, bins, counts = (
            column.to_numpy()
            for column in histogram.sort_by("step").sort_by("label").columns
        )
        intercept, slope = _fit_logistic_regression(bins / _RATIO_STEPS, labels, counts)
        return replace(self, intercept=intercept, slope=slope)


def _select_valid_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), PUNCTUATION_TABLE)


def _deduplicate_examples(labelled: DataFrame, store: Materializer) -> DataFrame:
    """Keep one `text` per `label` and fingerprint, so that a heavily duplicated text does not bias the word weights.

    The fingerprint combines the minimum and maximum hash of the five-word shingles, which exact duplicates and most
    near-duplicates share. Texts without duplicates mostly bypass the shuffle.
    """

    def add_fingerprint(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        hashes = words.shingles(5).view(np.int64)
        counts = words.shingle_counts(5)
        fingerprints = np.zeros(len(batch), np.int64)
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        fingerprints[counts > 0] = np.minimum.reduceat(
            hashes, starts
        ) + np.maximum.reduceat(hashes, starts)
        return batch["label"], fingerprints, batch["text"]

    texts = store(
        map_text_batches(
            labelled, add_fingerprint, "label int, likeness long, text string"
        ),
        "texts",
    )
    release_shuffles(labelled.sparkSession)
    dedup_keys = ["label", "likeness"]
    duplicate_groups = texts.groupBy(dedup_keys).count().filter(col("count") > 1)
    deduplicated = (
        filter_possible_matches(texts, duplicate_groups, dedup_keys)
        .groupBy(dedup_keys)
        .agg(F.max("text").alias("text"))
    )
    return (
        filter_definite_misses(texts, duplicate_groups, dedup_keys)
        .unionByName(deduplicated)
        .drop("likeness")
    )


def _previous_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the hash of each word's predecessor, using OOV for the first word of a text."""
    previous = np.roll(hashes, 1)
    previous[lengths_to_offsets(counts)[:-1][counts > 0]] = _OOV_HASH
    return previous


def _ngram_hashes(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and of the two-word phrase ending at that word."""
    phrases = mix64(
        _previous_hashes(words.hashes, words.counts) * GOLDEN_GAMMA + words.hashes
    )
    return words.hashes.view(np.int64), phrases.view(np.int64)


def _bloom_filter_bits(
    hashes: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter slot and bitmask of each hash."""
    probes = [
        np.uint8(1) << ((hashes >> 61 - 3 * probe).astype(np.uint8) & 7)
        for probe in range(_BLOOM_FILTER_PROBES)
    ]
    return hashes % num_slots, np.bitwise_or.reduce(probes)


def _count_word_pairs(
    words: TokenizedTexts, bloom_filter: np.ndarray, for_training: bool
) -> np.ndarray:
    """Return the text index, first word, second word, phrase and count of each distinct pair in each text.

    The word preceding an OOV word is only needed for training.
    """

    def mask_oov(hashes: np.ndarray) -> np.ndarray:
        slots, bits = _bloom_filter_bits(hashes, len(bloom_filter))
        return np.where(bloom_filter[slots] & bits == bits, hashes, _OOV_HASH)

    second, phrase = map(mask_oov, _ngram_hashes(words))
    first = _previous_hashes(second, words.counts)

    # Most pairs are entirely OOV, so sort only the remaining pairs and derive the OOV count by subtraction.
    is_candidate = (
        (second != _OOV_HASH)
        | (phrase != _OOV_HASH)
        | (for_training & (first != _OOV_HASH))
    )
    candidates = np.stack(
        [
            column[is_candidate]
            for column in (lengths_to_row_indices(words.counts), first, second, phrase)
        ]
    )
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    (starts,) = run_start_mask(*candidates).nonzero()
    pair_counts = np.vstack(
        [candidates[:, starts], np.diff(starts, append=candidates.shape[1])]
    )
    oov_counts = np.maximum(words.counts, 1) - np.bincount(
        candidates[0], minlength=len(words.counts)
    )
    return np.hstack(
        [
            pair_counts,
            np.broadcast_arrays(
                np.arange(len(oov_counts)), _OOV_HASH, _OOV_HASH, _OOV_HASH, oov_counts
            ),
        ]
    )


def _count_bigrams(pairs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    class_counts = {
        name: when(col("label") == label, col("uses")).otherwise(0)
        for label, name in enumerate(_CLASSES)
    }
    sums = [F.sum(name).alias(name) for name in _CLASSES]
    pair_counts = pairs.withColumns(class_counts).groupBy(_FILTERED_COLUMNS).agg(*sums)
    return vocabulary.resolve(pair_counts).groupBy("previous", "word").agg(*sums)


def _compute_ngram_weights(examples: DataFrame, min_lift: float) -> DataFrame:
    """Return the hash (`word`), `weight` (below 1) and `is_phrase` flag of every n-gram associated with a class.

    A single document is enough for a word. Every text contains many unique word pairs, so the first document with a
    phrase is discounted and only the remaining ones count as evidence.
    """

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_batches(batches, _COUNT_BATCH_BYTES):
            words = _tokenize(batch["text"])
            for is_phrase, ngrams in zip(
                (False, True), _ngram_hashes(words), strict=True
            ):
                hashes, sizes = sort_and_deduplicate_rows(ngrams, words.counts)
                encoded = pa.array(hashes).dictionary_encode()
                ngram_ids = encoded.indices.to_numpy()
                labels = np.repeat(batch["label"].to_numpy(), sizes)
                docs = np.bincount(ngram_ids)
                yield encoded.dictionary, np.full(
                    len(docs), is_phrase
                ), docs, np.bincount(ngram_ids, labels)

    num_docs, num_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if not 0 < num_toxic < num_docs:
        return examples.sparkSession.createDataFrame(
            [], "word long, weight double, is_phrase boolean"
        )
    counts = map_arrow_partitions(
        examples,
        count_doc_frequencies,
        "word long, is_phrase boolean, docs long, toxic long",
    )
    counts = counts.groupBy("word", "is_phrase").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
    )

    def half_deviance(docs, toxic_docs):
        """Return half the G statistic for `toxic_docs` out of `docs` documents, against the overall toxic rate."""
        cells = (toxic_docs, docs * (num_toxic / num_docs)), (
            docs - toxic_docs,
            docs * (1 - num_toxic / num_docs),
        )
        return sum(
            when(observed > 0, observed * log(observed / expected)).otherwise(0)
            for observed, expected in cells
        )

    def lift(docs: Column, toxic_docs: Column) -> Column:
        """Return the toxic to non-toxic document frequency ratio, smoothed by half a document of the minority class."""
        prior = 0.5 / min(num_toxic, num_docs - num_toxic)
        return (toxic_docs / num_toxic + prior) / (
            (docs - toxic_docs) / (num_docs - num_toxic) + prior
        )

    docs = col("docs")
    toxic_docs = col("toxic")
    discount = col("is_phrase").cast("long")
    ratio = lift(docs, toxic_docs)
    skew = 1 - min_lift * least(ratio, 1 / ratio)
    discounted_counts = {
        "docs": docs - discount,
        "toxic": toxic_docs - when(ratio > 1, discount).otherwise(0),
    }
    counts = (
        counts.withColumn("skew", skew)
        .withColumns(discounted_counts)
        .filter(least("skew", skew) > 0)
    )
    g_statistic = 2 * (
        half_deviance(docs, toxic_docs)
        + half_deviance(num_docs - docs, num_toxic - toxic_docs)
    )
    midpoint = when(col("is_phrase"), PHRASE_EVIDENCE).otherwise(WORD_EVIDENCE)
    # exp(G / 2) is the likelihood ratio in favour of a class association, so this is the posterior probability of an
    # association, rescaled to be zero at G = 0.
    confidence = -expm1(-col("evidence") / 2) / (
        1 + exp((midpoint - col("evidence")) / 2)
    )
    return counts.withColumn("evidence", g_statistic).select(
        "word", (col("skew") * confidence).alias("weight"), "is_phrase"
    )


def _signed_log_scale(ratio: Column) -> Column:
    """Scale ratios for calibration. They span orders of magnitude, so the scale is logarithmic away from zero."""
    return asinh(100 * ratio)


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression by Newton's method. A weak L2 penalty keeps the intercept and slope finite."""
    features = np.stack([np.ones_like(values), values])
    coefficients = np.zeros(2)
    l2_penalty = 0.5
    for _ in range(50):
        predicted = sigmoid(coefficients @ features)
        gradient = (
            features @ (weights * (predicted - labels)) + l2_penalty * coefficients
        )
        hessian = features * (
            weights * predicted * (1 - predicted)
        ) @ features.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
