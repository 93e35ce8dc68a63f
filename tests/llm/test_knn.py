import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from arenamart.llm.knn import quantize, replicate_to_tiles, top_k_inner_product
from tests.llm import brute_force
from tests.llm.support import make_typed_df
from tests.support import assert_rows_equal


def make_vectors_df(spark, rows):
    return make_typed_df(
        spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64())
    ).withColumn("cell", lit("extra"))


def generate_clustered_vectors(clusters: int, rows: int) -> dict[int, list[int]]:
    rng = np.random.default_rng(1)
    points = 1000 * np.eye(clusters)[np.arange(rows) % clusters] + rng.normal(
        0, 10, (rows, clusters)
    )
    return dict(enumerate(points.astype(int).tolist()))


def test_ties_duplicate_vectors_and_edge_cases_match_brute_force(spark):
    data = dict(enumerate(np.random.default_rng(0).integers(-3, 4, (200, 4)).tolist()))
    data |= {vec_id: [3, 3, 0, -1] for vec_id in range(200, 300)}
    data |= {300: [0, 0, 0, 0], 305: [], 310: [1], 315: [0, 1, 2, 3, 4, 5]}
    data |= {-5: [2**29, 2**29 + 1, 0, 0], -10: [2**30, 1]}
    queries = {vec_id: vector for vec_id, vector in data.items() if vec_id % 5 == 0}
    ignored_rows = [
        (None, [9, 9, 9, 9]),
        (400, None),
        (405, [9, None, 9, 9]),
        (5, [-9, 9, 9, 9]),
        (5, data[5]),
    ]
    input_dfs = (
        make_vectors_df(spark, [*vectors.items(), *ignored_rows])
        for vectors in (queries, data)
    )
    result = top_k_inner_product(
        *input_dfs, k=7, pivots=8, group_queries=16, block_rows=64
    )
    assert_rows_equal(result, brute_force.top_k(queries, data, 7))


def test_clustered_data_is_replicated_only_to_nearby_query_groups(spark):
    data = generate_clustered_vectors(clusters=6, rows=600)
    queries = dict(list(data.items())[:60])
    knn_args = (
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, data.items()),
        3,
        40,
        10,
        1000,
    )
    query_tiles, data_tiles = replicate_to_tiles(*knn_args)
    assert (
        data_tiles.count()
        <= len(data) * query_tiles.select("group", "part").distinct().count() / 5
    )
    assert_rows_equal(
        top_k_inner_product(*knn_args), brute_force.top_k(queries, data, 3)
    )


def test_returns_all_neighbours_when_fewer_than_k_and_clamps_overflowing_scores(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**62]), (2, [4]), (3, [1])])
    assert_rows_equal(
        top_k_inner_product(vectors_df.filter("vec_id = 1"), vectors_df, 10),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 2**62)],
    )


def test_empty_queries_or_data_return_no_neighbours(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_k_inner_product(vectors_df, empty_df, 3).isEmpty()
    assert top_k_inner_product(empty_df, vectors_df, 3).isEmpty()


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.0001], [float("nan")], [float("-inf")], [1.0, None], None]
    embeddings_df = make_typed_df(
        spark,
        enumerate(embeddings),
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    assert_rows_equal(
        embeddings_df.select("vec_id", quantize(col("embedding"), 1024)).dropna(),
        [(0, [512, -1])],
    )
