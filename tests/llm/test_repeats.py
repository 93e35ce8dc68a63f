import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arenamart.llm import repeats
from arenamart.llm.queries import repeated_passages
from arenamart.llm.repeats import (
    _find_repeated_short_runs,
    remove_repeats,
    strip_repeats_from_text,
)
from arenamart.llm.suffix_array import common_prefix_lengths, build_suffix_array
from arenamart.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_rows_equal


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, anchor_fragments: int
) -> None:
    result = remove_repeats(make_documents_df(spark, rows), window, anchor_fragments)
    reference = brute_force.repeated_spans([text for _, text in rows], window)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            [start for start, _ in spans],
            [end for _, end in spans],
            kept_bytes,
        )
        for (doc_id, text), (spans, kept_bytes) in zip(rows, reference, strict=True)
    ]
    assert_rows_equal(
        result.select("doc_id", "n_bytes", "spans.start", "spans.end", "kept"), expected
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), min_size=4, max_size=30).map(bytes),
        min_size=1,
        max_size=4,
    )
)
def test_suffix_array_and_lcp_match_naive_sort(parts):
    content = b"".join(parts)
    counts = np.array([len(part) - 3 for part in parts])
    data = np.frombuffer(content, np.uint8)
    starts = np.cumsum([0, *map(len, parts[:-1])])
    suffix_array = build_suffix_array(data, starts, counts, depth=4)
    prefixes = [content[start : start + 4] for start in suffix_array]
    assert prefixes == sorted(
        part[start : start + 4] for part in parts for start in range(len(part) - 3)
    )
    assert common_prefix_lengths(data, suffix_array, 4).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


@pytest.mark.parametrize("anchor_fragments", [512, 3])
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, anchor_fragments
):
    passage = generate_text(1, 12)
    original = generate_text(2, 150)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        f"{generate_text(seed, 10)} {passage} {generate_text(-seed - 100, 10)}"
        for seed in range(10, 50)
    ]
    texts += [apply_random_edits(original, seed, 3) for seed in range(20)] + [
        original
    ] * 10
    texts += [
        f"<{digits[:40]}>",
        f"[{digits[:40]}]",
        f"<{digits[50:89]}>",
        f"[{digits[50:89]}]",
    ]
    texts += [
        digits[100:130],
        digits[130:160],
        digits[110:150],
        "ab" * 21,
        "q" * 40,
        "r" * 41,
        "é" * 500,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_rows()], 40, anchor_fragments
    )


@pytest.mark.parametrize("window", [1, 13])
def test_binary_alphabet_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(120))) for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "xyzx"])), window, anchor_fragments=60
    )


def test_sample_digests_match_brute_force(spark, small_dir):
    rows = load_sample_texts(small_dir)
    reference = brute_force.repeated_spans([text for _, text in rows], 400)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(rows, reference, strict=True)
    ]
    assert_rows_equal(repeated_passages(spark, small_dir), expected)


def test_stripping_repeats_preserves_schema_and_utf8_boundaries(spark):
    # The multibyte characters before the passages share their last byte, and those after them share their first byte.
    docs = make_documents_df(
        spark,
        [
            (1, "1é shared passage ä1"),
            (2, "2ũ shared passage ö2"),
            (3, None),
            (4, "alone"),
        ],
    )
    result = strip_repeats_from_text(docs, 10)
    assert result.dtypes == docs.dtypes
    assert_rows_equal(
        result.select("doc_id", "text"), [(1, "11"), (2, "22"), (3, None), (4, "alone")]
    )


def test_empty_input_returns_no_repeats(spark):
    assert remove_repeats(make_documents_df(spark, []), 10).isEmpty()


def test_handles_long_text_with_thousands_of_spans(spark):
    passages = [f"{i}:{sha256(str(i).encode()).hexdigest()}:{i}" for i in range(10_000)]
    result = remove_repeats(
        make_documents_df(spark, [(1, "<".join(passages)), (2, ">".join(passages))]), 60
    )
    assert_rows_equal(
        result.selectExpr("size(spans)", "kept"),
        [(10_000, b"<" * 9_999), (10_000, b">" * 9_999)],
    )


@pytest.mark.parametrize("words", [1, 6])
def test_short_runs_match_brute_force(spark, words):
    rng, window = random.Random(words), 17
    tokens = ["a ", "b ", "é\n", "ccc  "] * 200 + [f"{i} " for i in range(150)]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(60))).strip().encode()
        for _ in range(80)
    ]
    rows = [
        *enumerate([*texts, b"x y " * 20_000 + b"z", b""]),
        *[(None, b"o n l y t w i c e")] * 2,
    ]
    runs = []
    for owner, text in rows:
        word_matches = list(re.finditer(rb"\S+", text))
        bounds = [
            (first.start(), last.end())
            for first, last in zip(
                word_matches, word_matches[words - 1 :], strict=False
            )
        ]
        runs += [
            (owner, range(start, end), text[start:end])
            for start, end in bounds
            if end - start < window
        ]
    run_counts = Counter(run for _, _, run in runs)
    texts_df = spark.createDataFrame(rows, "owner long, text binary")
    span_rows = _find_repeated_short_runs(
        texts_df, words, window, materialize
    ).collect()
    covered_offsets = {
        (row.owner, offset)
        for row in span_rows
        for span in row.spans
        for offset in range(*span)
    }
    assert covered_offsets == {
        (owner, offset)
        for owner, offsets, run in runs
        if run_counts[run] > 1
        for offset in offsets
    }


def test_common_passage_runs_are_not_materialized_per_occurrence(spark):
    passage = " ".join(map(str, range(100)))
    materialized_dfs = []
    texts = [(owner, f"<{owner:03}> {passage}".encode()) for owner in range(1000)]

    def materialize_spy(df, name):
        materialized_dfs.append(materialize(df, name))
        return materialized_dfs[-1]

    texts_df = spark.createDataFrame(texts, "owner long, text binary").coalesce(2)
    spans = _find_repeated_short_runs(texts_df, 51, 250, materialize_spy).select(
        "owner", "spans.start", "spans.end"
    )
    assert sum(df.count() for df in materialized_dfs) < 3 * len(texts)
    assert_rows_equal(spans, [(owner, [6], [len(text)]) for owner, text in texts])


def test_common_passage_windows_are_not_shuffled_per_occurrence(spark, monkeypatch):
    passage = generate_text(1, 50)
    original_cut = repeats._cut
    fragment_counts = []
    rows = [
        (seed, f"{generate_text(seed, 30)} {passage} {generate_text(seed + 5000, 30)}")
        for seed in range(10, 1210)
    ]

    def cut_spy(*args):
        fragments = original_cut(*args)
        fragment_counts.append(fragments.count())
        return fragments

    monkeypatch.setattr(repeats, "_cut", cut_spy)
    assert_matches_brute_force(spark, rows, 250, repeats.ANCHOR_FRAGMENTS)
    assert len(rows) <= sum(fragment_counts) < 15 * len(rows)


def test_removes_windows_repeated_only_across_shards(spark):
    # Every window contains most of the shared line, and the texts come in pairs that differ only in their first byte.
    line = generate_text(1, 10)[:34]
    texts = [f"{prefix}{i:03}{line}{i:03}" for i in range(100) for prefix in "<>"]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), len(line.encode()) + 6, anchor_fragments=4
    )
