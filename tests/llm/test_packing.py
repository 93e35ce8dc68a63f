import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from arenamart.llm.bpe import BpeCodec, get_tokenizer_path
from arenamart.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_windows,
    pack_pieces,
)
from arenamart.llm.queries import packed_documents
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    load_sample_texts,
    make_typed_df,
)
from tests.support import assert_rows_equal


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def expected_chunks(rows: list[tuple], tokenizer, window: int) -> list[tuple]:
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            start,
            len(ids[start : start + window]),
            len(ids),
            token_ids_to_bytes(ids[start : start + window]),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), window)
    ]


def get_contiguous_lengths(packed_pieces: list) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_window_includes_longest_remaining_piece_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for selected in pack_windows(lengths, 30):
        longest, *others = sorted(remaining.elements(), reverse=True)
        totals = (
            longest + sum(subset)
            for size in range(len(others) + 1)
            for subset in combinations(others, size)
        )
        assert sum(selected.elements()) == max(total for total in totals if total <= 30)
        assert selected[longest] and selected <= remaining
        remaining -= selected
    assert not remaining


def test_packs_sample_losslessly_with_near_optimal_sequence_count(
    spark, small_dir, tokenizer
):
    result = packed_documents(spark, small_dir)
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_chunks(load_sample_texts(small_dir), tokenizer, 4096)
    ]
    assert_rows_equal(
        result.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"), expected
    )
    lengths = get_contiguous_lengths(result.collect())
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) // 4096 + 2


def test_sharded_packing_handles_edge_cases_and_skewed_lengths(spark, tokenizer):
    rows = [*edge_case_rows(), *((doc_id, "the same length") for doc_id in range(300))]
    docs = make_documents_df(spark, rows)
    packed_df = pack_pieces(
        split_into_pieces(
            docs, BpeCodec.for_corpus(docs, get_tokenizer_path()), 100, 2
        ),
        100,
        shard_pieces=300,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_chunks(rows, tokenizer, 100)
    )
    assert max(get_contiguous_lengths(packed_df.collect())) == 100


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (1, 0, 9, token_ids_to_bytes([1] * 9)),
        (2, 0, 2, token_ids_to_bytes([2, 2])),
        (3, 0, 4, token_ids_to_bytes([3] * 4)),
    ]
    pieces = make_typed_df(
        spark,
        rows,
        doc_id=pa.int64(),
        start=pa.int64(),
        length=pa.int64(),
        ids=pa.binary(),
    )
    expected = [
        (0, 11, [0, 9], token_ids_to_bytes([1] * 9 + [2, 2, 7])),
        (1, 4, [0], token_ids_to_bytes([3] * 4)),
    ]
    assert_rows_equal(
        assemble_sequences(pack_pieces(pieces, 12), 12, pad_id=7), expected
    )
    assert pack_pieces(pieces.limit(0), 12).isEmpty()


def test_null_doc_ids_do_not_skew_shards(spark):
    pieces = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "0L AS start",
        "8L AS length",
        "id AS row",
        "'own' AS shard",
    )
    packed_pieces = pack_pieces(pieces, window=64, shard_pieces=100).collect()
    assert sorted((piece.row, piece.shard) for piece in packed_pieces) == [
        (i, "own") for i in range(6000)
    ]
    assert len({(piece.sequence_id, piece.offset) for piece in packed_pieces}) == 6000
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in packed_pieces).values()) <= 200
    )
