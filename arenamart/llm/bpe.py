"""BPE encoding and decoding of a corpus, using a precomputed lexicon of its frequent words.

A first pass counts the words. The most frequent ones are encoded once and compiled into a minimal finite-state
transducer, which every executor memory-maps. Encoding then looks words up in this lexicon and applies BPE merges only
to the misses, so the lexicon affects performance but never the output. The token ids match those of the `tokenizers`
library with `add_special_tokens=False`.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from arenamart.llm.arrays import lengths_to_offsets
from arenamart.llm.bpe_vocabulary import BpeVocabulary
from arenamart.llm.tables import doc_id, select_texts
from arenamart.llm.transducer import Transducer
from arenamart.llm.workers import (
    Columns,
    map_arrow_partitions,
    release_free_memory,
    write_shared_file,
    iter_text_batches,
)

MAX_LEXICON_WORDS = 100_000

# Together with MAX_LEXICON_WORDS, this bounds the lexicon size. Longer words are always encoded on the fly.
_MAX_LEXICON_WORD_BYTES = 48

# Each distinct word is looked up once per batch, so larger batches than usual are more efficient.
_SLICE_BYTES = 4 << 20
_COUNTS_PER_FLUSH = 1 << 20
_LEXICON_BATCH_SIZE = 1 << 13


def get_tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class BpeCodec:
    """A BPE encoder and decoder backed by a broadcast vocabulary and a lexicon file distributed through SparkFiles."""

    vocabulary: Broadcast
    lexicon_file: str

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        lexicon_words: int = MAX_LEXICON_WORDS,
    ) -> Self:
        """Build a codec whose lexicon contains the `lexicon_words` most frequent words in `docs`."""
        spark = docs.sparkSession
        vocabulary = BpeVocabulary(Path(tokenizer_path).read_text(encoding="utf-8"))
        broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
        words = _collect_frequent_words(docs, broadcast_vocabulary, lexicon_words)
        path = write_shared_file(
            spark,
            "lexicon",
            ".fst",
            Transducer.compile(_iter_lexicon_entries(words, vocabulary)).to_bytes(),
        )
        release_free_memory()
        spark.sparkContext.addFile(path)
        return cls(broadcast_vocabulary, path.rpartition("/")[2])

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and token `ids` for every row, regardless of its id. Null or blank text has no tokens."""
        return self.map_encoded(
            docs,
            lambda doc_ids, token_ids: (doc_ids, token_ids),
            "doc_id long, ids array<int>",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return `doc_id` and the `text` decoded from `ids` for every row, skipping null and unknown token ids."""

        def decode_batch(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], self.vocabulary.value.decode(batch["ids"])

        rows = encoded.select(doc_id(), "ids")
        return map_arrow_partitions(
            rows, lambda batches: map(decode_batch, batches), "doc_id long, text string"
        )

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """Like `encode`, but add a `decoded` column that shows each document as a model will see it."""

        def add_decoded_text(doc_ids: pa.Array, token_ids: pa.ListArray) -> Columns:
            return doc_ids, token_ids, self.vocabulary.value.decode(token_ids)

        return self.map_encoded(
            docs, add_decoded_text, "doc_id long, ids array<int>, decoded string"
        )

    def map_encoded(
        self,
        docs: DataFrame,
        func: Callable[[pa.Array, pa.ListArray], Columns],
        schema: str,
    ) -> DataFrame:
        """Encode `docs` and apply `func` to the document ids and token ids of each batch in the same worker."""

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            lexicon = Transducer.memory_mapped(SparkFiles.get(self.lexicon_file))
            for batch in iter_text_batches(batches, _SLICE_BYTES):
                yield func(
                    batch["doc_id"],
                    encode_texts(batch["text"], self.vocabulary.value, lexicon),
                )

        return map_arrow_partitions(select_texts(docs), encode_partition, schema)


def encode_texts(
    texts: pa.Array, vocabulary: BpeVocabulary, lexicon: Transducer
) -> pa.ListArray:
    """Return the token ids of each text. Each distinct word is encoded once, by lexicon lookup or else BPE merges."""
    words, word_counts = vocabulary.split(texts)
    words = words.dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.translate(words.dictionary)
    token_ids = pa.concat_arrays(
        [lexicon_ids, vocabulary.merge(words.dictionary.filter(~in_lexicon))]
    )
    positions = (
        np.where(
            in_lexicon, in_lexicon.cumsum(), len(lexicon_ids) + (~in_lexicon).cumsum()
        )
        - 1
    )
    ids_per_word = token_ids.take(positions.take(words.indices.to_numpy()))
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(lengths_to_offsets(word_counts)), ids_per_word.values
    )


def _iter_lexicon_entries(
    words: pa.Array, vocabulary: BpeVocabulary
) -> Iterator[tuple[bytes, tuple[int, ...]]]:
    for start in range(0, len(words), _LEXICON_BATCH_SIZE):
        batch = words[start : start + _LEXICON_BATCH_SIZE]
        yield from zip(
            batch.to_pylist(),
            map(tuple, vocabulary.merge(batch).to_pylist()),
            strict=True,
        )


def _collect_frequent_words(
    docs: DataFrame, vocabulary: Broadcast, max_words: int
) -> pa.Array:
    def merge_counts(partial_counts: list[pa.StructArray]) -> Columns:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return totals["values"].combine_chunks(), totals["counts_sum"].combine_chunks()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = []
        for batch in iter_text_batches(batches, _SLICE_BYTES):
            partial_counts.append(
                vocabulary.value.split(batch["text"])[0]
                .cast(pa.binary())
                .value_counts()
            )
            if sum(map(len, partial_counts)) > _COUNTS_PER_FLUSH:
                yield merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield merge_counts(partial_counts)

    counts = map_arrow_partitions(
        select_texts(docs).select("text"), count_words, "word binary, uses long"
    )
    totals = (
        counts.filter(length("word") <= _MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    top_words = (
        totals.filter(col("uses") > 1).orderBy(desc("uses"), "word").limit(max_words)
    )
    return top_words.select("word").toArrow()["word"].combine_chunks()
