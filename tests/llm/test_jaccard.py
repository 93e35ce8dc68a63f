import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_if

from arenamart.llm.jaccard import JaccardJoin
from arenamart.llm.set_families import FamilyPack
from arenamart.llm.shingle_sets import FIRST_COMMON_TOKEN
from arenamart.llm.skip_index import (
    JaccardThreshold,
    probe_posting_lists,
    split_long_posting_lists,
)
from arenamart.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal

TOKEN_SETS = st.sets(st.integers(0, 12))


def generate_corpus() -> list[tuple]:
    """Generate a large near-duplicate cluster, an edit chain, a shared passage, and short and two-token texts."""
    rng = random.Random(0)
    original = generate_text(1, 150)
    edit_chain = [generate_text(2, 120)]
    for seed in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 1))
    texts = [
        apply_random_edits(original, seed, seed % 7) for seed in range(70)
    ] + edit_chain
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, seed % 20)}"
        for seed in range(100, 140)
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words too",
        "É",
        "é",
        apply_random_edits(generate_text(9012, 80), 0, 1),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(40)]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def test_pairs_match_brute_force_when_posting_lists_and_families_are_split(spark):
    join = JaccardJoin(width=4, similarity=0.75, list_entries=6, pack_members=8)
    assert_rows_equal(
        join.pairs(make_documents_df(spark, generate_corpus())),
        brute_force.similar_pairs(generate_corpus(), 4, "0.75"),
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 0.9), JaccardJoin(5, 0.8, list_entries=6, pack_members=8)]
)
def test_components_match_brute_force(spark, join):
    component_by_id = brute_force.connected_components(
        brute_force.similar_pairs(generate_corpus(), join.width, str(join.similarity))
    )
    expected = [
        (
            doc_id,
            len(brute_force.shingle_set(text, join.width)),
            component_by_id.get(doc_id, doc_id),
        )
        for doc_id, text in generate_corpus()
    ]
    assert_rows_equal(
        join.components(make_documents_df(spark, generate_corpus())), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, words[:100]), (2, words[:90]), (3, words[100:200]), (4, words[100:189])]
    docs = make_documents_df(
        spark,
        [
            *((doc_id, " ".join(doc_words)) for doc_id, doc_words in rows),
            (None, "a"),
            (None, "a"),
            (5, None),
        ],
    )
    deduplicated_df = JaccardJoin(width=1, similarity=0.9).drop_near_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(1,), (3,), (4,), (5,), (None,), (None,)]
    )


@pytest.mark.parametrize(
    "token, indexed", [(7, 1500), (7, 1), (FIRST_COMMON_TOKEN, 1500)]
)
def test_long_posting_lists_split_into_bounded_cells_covering_each_pair_once(
    spark, token, indexed
):
    postings = spark.range(1500).selectExpr(
        "id AS family",
        "100 AS size",
        "0 AS position",
        f"{token}L AS token",
        f"id < {indexed} AS is_indexed",
    )
    cells = split_long_posting_lists(postings, 128, materialize).groupBy("cell")
    cell_counts = cells.agg(count_if("is_probe"), count_if("is_indexed")).collect()
    assert (
        max(max(num_probes, num_entries) for _, num_probes, num_entries in cell_counts)
        <= 2 * 128
    )
    assert (
        sum(num_probes * num_entries for _, num_probes, num_entries in cell_counts)
        == 1500 * indexed
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(8, 14), st.integers(0, 3)),
        min_size=1,
        max_size=25,
    )
)
def test_probing_returns_exactly_the_pairs_passing_the_positional_filter(postings):
    threshold, postings = JaccardThreshold(Fraction(7, 10)), sorted(postings)
    rows = [
        dict(
            token=token,
            cell=0,
            family=family,
            size=size,
            position=position,
            is_indexed=True,
            is_probe=True,
        )
        for family, (token, size, position) in enumerate(postings)
    ]
    posting_lists = pa.RecordBatch.from_pylist(rows)
    candidate_pairs = {
        pair
        for pair_columns in probe_posting_lists(posting_lists, threshold)
        for pair in zip(*pair_columns, strict=True)
    }
    assert candidate_pairs == {
        (left, right)
        for left, (left_token, left_size, left_position) in enumerate(postings)
        for right, (right_token, right_size, right_position) in enumerate(postings)
        if left < right and left_token == right_token
        if threshold.is_met(
            min(left_size - left_position, right_size - right_position),
            left_size,
            right_size,
        )
    }


@settings(deadline=None)
@given(
    TOKEN_SETS,
    st.lists(TOKEN_SETS, min_size=1),
    TOKEN_SETS,
    st.lists(TOKEN_SETS, min_size=1),
)
def test_delta_encoded_overlaps_match_set_intersections(
    left_base, left_sets, right_base, right_sets
):
    tokens_type = pa.list_(pa.int64())
    member_type = pa.struct(
        {"doc_id": pa.int64(), "added": tokens_type, "removed": tokens_type}
    )

    def make_pack(base: set, members: list[set]) -> FamilyPack:
        deltas = [
            (doc_id, list(member - base), list(base - member))
            for doc_id, member in enumerate(members)
        ]
        return FamilyPack.of(
            pa.scalar(sorted(base), tokens_type),
            pa.scalar(deltas, pa.list_(member_type)),
        )

    overlaps = make_pack(left_base, left_sets).overlaps(
        make_pack(right_base, right_sets)
    )
    assert overlaps.tolist() == [
        [len(left & right) for right in right_sets] for left in left_sets
    ]
