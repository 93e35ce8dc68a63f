from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arenamart.llm.bpe import BpeCodec, encode_texts, get_tokenizer_path
from arenamart.llm.bpe_vocabulary import BpeVocabulary
from arenamart.llm.queries import token_digests
from arenamart.llm.transducer import Transducer
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    load_sample_texts,
    make_typed_df,
)
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *"' 's 'LL 're a the Σ İ ́ ½ 12 ! <|endoftext|>".split(),
    " ",
    "\n",
    "\x1c",
    "\x85",
]


@pytest.fixture(scope="module")
def vocabulary() -> BpeVocabulary:
    return BpeVocabulary(Path(get_tokenizer_path()).read_text(encoding="utf-8"))


def encode_text(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=30
        ).map("".join),
        max_size=8,
    )
)
def test_encode_and_decode_match_reference_tokenizer(vocabulary, tokenizer, texts):
    lexicon = Transducer.compile(
        (word.encode(), tuple(encode_text(tokenizer, word)))
        for word in ("the", "a", "'s", "!")
    )
    encoded = encode_texts(pa.array(texts, pa.string()), vocabulary, lexicon)
    assert encoded.to_pylist() == [encode_text(tokenizer, text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == tokenizer.decode_batch(
        encoded.to_pylist(), False
    )


def test_unicode_and_long_word_encoding_matches_reference_tokenizer(
    vocabulary, tokenizer
):
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x110000, 97))
    ]
    texts = [
        " ".join(f"A{character}b" for character in characters[start::50])
        for start in range(50)
    ]
    texts += [
        "a" * 10_001,
        "thequickbrownfox" * 40,
        "!?" * 99,
        "<|ENDOFTEXT|><|startoftext|>'s",
        "😀" * 30,
    ]
    encoded = encode_texts(pa.array(texts), vocabulary, Transducer.compile([]))
    assert encoded.to_pylist() == [encode_text(tokenizer, text) for text in texts]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=4)
    ),
    st.lists(st.text("abcé")),
)
def test_transducer_accepts_only_compiled_words(entries, extra_words):
    transducer = Transducer.compile(
        (word.encode(), tuple(ids)) for word, ids in entries.items()
    )
    words = [*extra_words, *entries]
    is_known, ids = transducer.translate(pa.array(words, pa.string()))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_memory_mapped_transducer_shares_suffix_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = [
        (stem + suffix, (stems[stem], suffixes[suffix]))
        for stem in stems
        for suffix in suffixes
    ]
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    transducer = Transducer.memory_mapped(str(tmp_path / "lexicon"))
    assert transducer.states == Transducer.compile(entries[:2]).states
    assert transducer.translate(pa.array(["talked", "talk", "walking"]))[
        1
    ].to_pylist() == [[2, 8], [1, 7]]


def test_codec_encodes_and_decodes_edge_case_rows(spark, tokenizer):
    docs = make_documents_df(spark, edge_case_rows())
    codec = BpeCodec.for_corpus(docs, get_tokenizer_path(), lexicon_words=500)
    expected_ids = [
        (doc_id, encode_text(tokenizer, text)) for doc_id, text in edge_case_rows()
    ]
    assert_rows_equal(codec.encode(docs), expected_ids)
    invalid_id_rows = [(1, None), (2, [None, 99_999, 320])]
    encoded = make_typed_df(
        spark,
        expected_ids + invalid_id_rows,
        doc_id=pa.int64(),
        ids=pa.list_(pa.int32()),
    )
    expected_texts = [
        (doc_id, tokenizer.decode(ids, False))
        for doc_id, ids in (*expected_ids, (1, []), (2, [320]))
    ]
    assert_rows_equal(codec.decode(encoded), expected_texts)


def test_token_digests_match_reference_on_sample_data(spark, small_dir, tokenizer):
    def compute_digests(ids: list[int]) -> tuple:
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (doc_id, *compute_digests(encode_text(tokenizer, text)))
        for doc_id, text in load_sample_texts(small_dir)
    ]
    assert_rows_equal(token_digests(spark, small_dir), expected)


def test_encode_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert BpeCodec.for_corpus(docs, get_tokenizer_path()).encode(docs).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        BpeVocabulary(
            Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
        )
