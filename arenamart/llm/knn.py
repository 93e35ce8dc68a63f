"""Exact top-k inner product search, implemented as a Voronoi-partitioned k-nearest-neighbour join.

See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (VLDB 2012). An extra coordinate maps
all vectors onto a sphere, where a higher inner product corresponds to a shorter distance. Queries and data rows are
assigned to the cell of their nearest pivot. Per-cell statistics bound the distance to a query's k-th neighbour, so each
query group receives only the rows within that bound. Clustered vectors need little replication. For uniformly
distributed vectors the bounds prune nothing, and every group is compared with all rows, block by block.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from arenamart.llm.arrays import from_lists, concat_ranges, lengths_to_row_indices
from arenamart.llm.workers import map_arrow_partitions
from arenamart.scratch import materialize
from arenamart.session import run_concurrently

# Limits the size of the broadcast routing table, which has at most MAX_PIVOTS^2 rows.
MAX_PIVOTS = 1024

_SAMPLES_PER_PIVOT = 32
_LLOYD_ITERATIONS = 8
_MAX_SCORES_PER_BATCH = 1 << 21

# Rounding error in unit-sphere distances is far smaller than this, so a bound widened by it never misses a neighbour.
_DISTANCE_TOLERANCE = 1e-5


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = 256,
    group_queries: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return each query's top `k` rows of `data` as `query_id`, 1-based `rank`, `vec_id` and integer `score`.

    Both inputs have a `vec_id` and an integer `vector`. The row with the query's own id is excluded, and ties are
    broken by the smaller id. Rows with a null id, vector or component are ignored. Duplicate ids are resolved by
    keeping the greatest vector. Short vectors are zero-padded, and scores are clamped to the 64-bit range.

    The `pivots` are fitted on a sample of 32 rows per pivot, which affects only performance. Each task compares about
    `group_queries` queries with about `block_rows` rows at a time, regardless of cell skew.
    """
    query_tiles, data_tiles = replicate_to_tiles(
        queries, data, k, pivots, group_queries, block_rows
    )
    tile_key = "group", "part", "block"
    tiles = query_tiles.groupBy(*tile_key).cogroup(data_tiles.groupBy(*tile_key))
    candidates = tiles.applyInArrow(
        lambda left, right: _compute_tile_top_k(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def replicate_to_tiles(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int,
    group_queries: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate the queries and the data to the tiles (`group`, `part`, `block`) in which they must be compared."""
    if not 1 <= pivots <= MAX_PIVOTS:
        raise ValueError(f"The number of pivots must be from 1 to {MAX_PIVOTS}.")
    spark, queries, data = (
        data.sparkSession,
        _filter_valid_vectors(queries),
        _filter_valid_vectors(data),
    )
    partitioner = _VoronoiPartitioner.fit(data, pivots)
    queries, data = run_concurrently(
        spark,
        lambda: partitioner.assign(queries, True),
        lambda: partitioner.assign(data, False),
    )
    query_routes, data_routes = _plan_replication(
        partitioner.pivots,
        _collect_cell_stats(queries),
        _collect_cell_stats(data),
        _collect_nearest_to_pivots(data, k + 1),
        k + 1,
        group_queries,
    )

    def broadcast_routes(routes: list[tuple]) -> DataFrame:
        routes_df = spark.createDataFrame(
            routes, "cell int, group int, queries long, rows long, min_distance double"
        )
        split_counts = {
            "parts": ceil(col("queries") / group_queries),
            "blocks": ceil(col("rows") / block_rows),
        }
        return broadcast(routes_df.withColumns(split_counts))

    def assign_tiles(
        df: DataFrame, hash_column: str, replication_column: str
    ) -> DataFrame:
        df = df.withColumn(
            hash_column, pmod(xxhash64("vec_id"), col(f"{hash_column}s"))
        )
        df = df.withColumn(
            replication_column,
            explode(sequence(lit(0), col(f"{replication_column}s") - 1)),
        )
        return df.select("group", "part", "block", "vec_id", "vector")

    routed_data = data.join(broadcast_routes(data_routes), "cell").filter(
        col("distance") >= col("min_distance")
    )
    return assign_tiles(
        queries.join(broadcast_routes(query_routes), "cell"), "part", "block"
    ), assign_tiles(routed_data, "block", "part")


@dataclass(frozen=True)
class _VoronoiPartitioner:
    """Assigns vectors to the nearest of the `pivots` in the lifted space. `norm` is the largest data vector norm."""

    norm: float
    pivots: np.ndarray

    @classmethod
    def fit(cls, data: DataFrame, num_pivots: int) -> Self:
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        num_dims, max_norm = data.agg(
            F.max(size("vector")), sqrt(F.max(squared_norm))
        ).first()
        initial_partitioner = cls(max_norm or 1.0, np.zeros((1, (num_dims or 0) + 1)))
        sample = (
            data.orderBy(xxhash64("vec_id"))
            .limit(num_pivots * _SAMPLES_PER_PIVOT)
            .toArrow()
        )
        if not len(sample):
            return initial_partitioner
        points = initial_partitioner.lift(
            sample["vector"].combine_chunks(), are_queries=False
        )
        pivots = np.unique(points[:num_pivots], axis=0)
        for _ in range(_LLOYD_ITERATIONS):
            assignments = _pairwise_distances(points, pivots).argmin(axis=1)
            pivots = np.array(
                [
                    points[assignments == cell].mean(axis=0)
                    for cell in np.unique(assignments)
                ]
            )
        return cls(initial_partitioner.norm, pivots)

    def lift(self, vectors: pa.ListArray, are_queries: bool) -> np.ndarray:
        """Map vectors onto the unit sphere. An all-zero query, for which all rows tie, stays at the origin."""
        points = _to_matrix(vectors, self.pivots.shape[1] - 1).astype(np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [points / self.norm, np.sqrt(np.maximum(1 - (norms / self.norm) ** 2, 0))]
        )

    def assign(self, df: DataFrame, are_queries: bool) -> DataFrame:
        """Deduplicate by id, then add each row's `cell` and its `distance` from that cell's pivot."""

        def assign_batch(batch: pa.RecordBatch) -> tuple:
            distances = _pairwise_distances(
                self.lift(batch["vector"], are_queries), self.pivots
            )
            return (
                batch["vec_id"],
                batch["vector"],
                distances.argmin(axis=1),
                distances.min(axis=1),
            )

        df = df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        schema = "vec_id long, vector array<long>, cell int, distance double"
        return materialize(
            map_arrow_partitions(
                df, lambda batches: map(assign_batch, batches), schema
            ),
            "voronoi-cells",
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _collect_cell_stats(df: DataFrame) -> list[np.ndarray]:
    """Collect the id, row count and radius of each non-empty cell."""
    stats = (
        df.groupBy("cell").agg(count("*"), F.max("distance")).toArrow().sort_by("cell")
    )
    return [column.to_numpy() for column in stats.columns]


def _collect_nearest_to_pivots(df: DataFrame, rows_per_cell: int) -> list[np.ndarray]:
    """Collect the cell and distance of the `rows_per_cell` rows nearest to each cell's pivot."""
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy("cell").orderBy("distance"))
    )
    nearest_rows = (
        ranked.filter(col("place") <= rows_per_cell)
        .select("cell", "distance")
        .toArrow()
    )
    return [column.to_numpy() for column in nearest_rows.columns]


def _plan_replication(
    pivots: np.ndarray,
    query_stats: list,
    data_stats: list,
    nearest_rows: list,
    num_neighbours: int,
    group_queries: int,
) -> tuple[list[tuple], list[tuple]]:
    """Assign each query cell to a group, and route each data cell to the groups that need its rows.

    A data route applies only to rows at or beyond a minimum distance from their pivot. By the triangle inequality,
    every query in a cell has `num_neighbours` of the `nearest_rows` within an upper bound, so all of its neighbours lie
    within that bound plus the cell radius of the cell's pivot.
    """
    (query_cells, query_counts, query_radii), (data_cells, data_counts, data_radii) = (
        query_stats,
        data_stats,
    )
    pivot_distances = _pairwise_distances(pivots[query_cells], pivots)
    upper_bounds = np.sort(
        query_radii[:, None] + pivot_distances[:, nearest_rows[0]] + nearest_rows[1],
        axis=1,
    )
    knn_bounds = (
        upper_bounds[:, num_neighbours - 1]
        if upper_bounds.shape[1] >= num_neighbours
        else np.inf
    )
    min_distances = (
        pivot_distances[:, data_cells]
        - (knn_bounds + query_radii + _DISTANCE_TOLERANCE)[:, None]
    )

    query_routes = []
    data_routes = []
    unassigned = np.arange(len(query_cells) if len(data_cells) else 0)
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(
                pivot_distances[unassigned[0], query_cells[unassigned]], kind="stable"
            )
        ]
        members, unassigned = np.split(
            unassigned,
            [
                max(
                    1,
                    np.count_nonzero(
                        query_counts[unassigned].cumsum() <= group_queries
                    ),
                )
            ],
        )
        group_min_distances = min_distances[members].min(axis=0)
        is_needed = group_min_distances <= data_radii
        group = (
            int(members[0]),
            int(query_counts[members].sum()),
            int(data_counts[is_needed].sum()),
        )
        query_routes += [(cell, *group, None) for cell in query_cells[members].tolist()]
        data_routes += [
            (cell, *group, min_distance)
            for cell, min_distance in zip(
                data_cells[is_needed].tolist(),
                group_min_distances[is_needed].tolist(),
                strict=True,
            )
        ]
    return query_routes, data_routes


def _compute_tile_top_k(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return the top rows of one tile for each query. Selects `k` + 1 rows in case one is the query itself."""
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        data_matrix = _to_matrix(data["vector"].combine_chunks())
        query_matrix = _to_matrix(
            queries["vector"].combine_chunks(), data_matrix.shape[1]
        )
        query_ids = queries["vec_id"].to_numpy()
        data_ids = data["vec_id"].to_numpy()
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(data_ids))
        for start in range(0, len(query_matrix), batch_size):
            scores = _exact_inner_products(
                query_matrix[start : start + batch_size], data_matrix
            )
            query_idx, data_idx = _top_k_indices(scores, min(k + 1, len(data_ids)))
            results.append(
                np.stack(
                    [
                        query_ids[start + query_idx],
                        data_ids[data_idx],
                        scores[query_idx, data_idx],
                    ]
                )
            )
    triples = np.hstack(results)
    return pa.table(
        list(triples[:, triples[0] != triples[1]]),
        names=["query_id", "vec_id", "score"],
    )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using doubles if every partial sum fits and big integers otherwise."""
    as_doubles = left.astype(np.float64), right.astype(np.float64)
    if (
        np.abs(as_doubles[0]).sum(axis=1).max() * np.abs(as_doubles[1]).max(initial=0)
        < 2**52
    ):
        return (as_doubles[0] @ as_doubles[1].T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-(2**63), 2**63 - 1)
        .astype(np.int64)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `k` highest scores in each row, breaking ties by the lower column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return np.nonzero(
        is_above
        | is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )


def _to_matrix(vectors: pa.ListArray, num_dims: int | None = None) -> np.ndarray:
    values, lengths = from_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=num_dims or 0)), np.int64)
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix[:, :num_dims]


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
