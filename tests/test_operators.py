import random

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from arenamart.operators import lookup
from arenamart.operators.asof import asof_join
from arenamart.operators.components import connected_components
from arenamart.operators.merge import find_changed_keys, upsert_rows
from arenamart.operators.ordered import (
    OrderedGroups,
    previous_non_null,
    running_sum,
    group_aggregate,
)
from arenamart.operators.ranks import exact_quantiles, with_rank_counts
from tests.support import assert_rows_equal, make_df


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_ordered_groups_match_sequential_reference(spark, sliced, keys):
    rng = random.Random(1)
    key_values = [
        rng.choice(["hot", "hot", None, f"k{step % 90}"]) for step in range(900)
    ]
    steps = [None, *range(1, 900)]
    # Long runs of nulls force the last non-null value to be carried forward across entire slices.
    values = [rng.randint(-5, 5) if step % 300 > 200 else None for step in range(900)]

    expected, running_sums, last_values = [], {}, {}
    groups = key_values if keys else [None] * 900
    for group, step, value in zip(groups, steps, values, strict=True):
        running_sums[group] = running_sums.get(group, 0) + (value or 0)
        expected.append((group, (step, running_sums[group], last_values.get(group))))
        last_values[group] = last_values.get(group) if value is None else value

    ordered = OrderedGroups.of(
        make_df(spark, key=key_values, step=steps, value=values), keys, ["step"]
    )
    result = ordered.with_columns(
        running=running_sum("value"),
        last=previous_non_null("value"),
        size=group_aggregate(F.sum, lit(1)),
    )
    assert_rows_equal(
        result.rows.drop("key", "value"),
        [(*row, groups.count(group)) for group, row in expected],
    )


def test_rank_counts_handle_ties_spanning_multiple_slices(spark, sliced):
    rng = random.Random(1)
    values = [rng.choice([7, 7, rng.randrange(100)]) for _ in range(500)]
    ranked = with_rank_counts(
        OrderedGroups.of(
            make_df(spark, value=values, id=list(range(500))), [], ["value", "id"]
        )
    )
    assert_rows_equal(
        ranked.select("id", "below", "above"),
        [
            (i, sum(v < value for v in values), sum(v > value for v in values))
            for i, value in enumerate(values)
        ],
    )


def test_exact_quantiles_do_not_interpolate(spark):
    df = make_df(spark, key=["a"] * 4 + ["b"], value=[1, 2, 2, 100, -7])
    quantiles = exact_quantiles(df, ["key"], "value", low=25, median=50, high=76)
    assert_rows_equal(quantiles, [("a", 1, 2, 100), ("b", -7, -7, -7)])


def test_asof_join_matches_equal_timestamps_and_keeps_all_left_rows(spark):
    left_df = make_df(spark, key=["a", "a", "a", "a", None], time=[1, 2, 2, None, 9])
    history_df = make_df(
        spark, key=["a", "a", "a", None], time=[2, 2, 3, 1], note=["x", "y", "z", "w"]
    )
    assert_rows_equal(
        asof_join(left_df, history_df, ["key"], "time", "last").select(
            "time", "last.note"
        ),
        [(1, None), (2, "y"), (2, "y"), (None, None), (9, None)],
    )


@pytest.fixture(scope="module")
def versions(spark):
    target_df = make_df(
        spark, key=["kept", "matched", None], left=[1, 1, 1], right=[1, 1, 1]
    )
    source_df = make_df(
        spark, key=["new", "matched", None], left=[2, None, 1], right=[2, 2, 1]
    )
    return target_df, source_df


def test_upsert_overwrites_update_columns_even_with_null(versions):
    assert_rows_equal(
        upsert_rows(*versions, ["key"], update_columns=["left"]),
        [("kept", 1, 1), ("matched", None, 1), ("new", 2, 2), (None, 1, 1)],
    )


@pytest.mark.parametrize("update_columns", [None, ["left", "right"]])
def test_upsert_duplicates_null_key_without_null_safe_matching(
    versions, update_columns
):
    assert_rows_equal(
        upsert_rows(*versions, ["key"], update_columns, match_nulls=False),
        [
            ("kept", 1, 1),
            ("matched", None, 2),
            ("new", 2, 2),
            (None, 1, 1),
            (None, 1, 1),
        ],
    )


def test_upsert_rejects_unknown_update_column(versions):
    with pytest.raises(ValueError, match="middle"):
        upsert_rows(*versions, ["key"], update_columns=["middle"])


def test_find_changed_keys_excludes_unchanged_rows(versions):
    assert_rows_equal(
        find_changed_keys(*versions, ["key"]),
        [("new", "inserted"), ("matched", "updated")],
    )


@pytest.mark.parametrize("bitmap_words", [1, 1024])
def test_key_set_is_exact_despite_bitmap_false_positives(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(lookup, "FEW_KEYS", 0)
    monkeypatch.setattr(lookup, "_BITMAP_WORDS", bitmap_words)
    expected_keys = [None, *range(0, 1000, 7)]
    key_set = lookup.KeySet.of(make_df(spark, key=expected_keys * 2), ["key"])
    assert_rows_equal(
        key_set.pick(make_df(spark, key=[None, *range(1000)])),
        [(key,) for key in expected_keys],
    )


def test_connected_components_on_long_shuffled_chain(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = make_df(spark, left=chain[:-1], right=chain[1:])
    assert_rows_equal(
        connected_components(edges, "left", "right"), [(node, 0) for node in chain]
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.tuples(*[strategies.integers(0, 30)] * 2),
        min_size=15,
        max_size=30,
        unique=True,
    )
)
def test_connected_components_on_random_graphs(spark, edges):
    component_by_node = {}
    for left, right in edges:
        if left != right:
            merged = component_by_node.get(left, {left}) | component_by_node.get(
                right, {right}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    left_nodes, right_nodes = map(list, zip(*edges, strict=True))
    components = connected_components(
        make_df(spark, left=left_nodes, right=right_nodes), "left", "right"
    )
    assert_rows_equal(
        components,
        [(node, min(component)) for node, component in component_by_node.items()],
    )
