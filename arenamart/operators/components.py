"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
with the logarithm of a component's size rather than its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from arenamart.operators.joins import null_safe_join
from arenamart.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by the component's smallest node."""
    directed_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("peer")
    )
    directed_edges = directed_edges.filter(col("node") > col("peer"))
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(_large_star(directed_edges)), "component-links"
        )
    roots = directed_edges.select(col("peer").alias("node"), "peer").distinct()
    return directed_edges.union(roots).withColumnRenamed("peer", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("peer")).agg(
        F.min("peer").alias("smallest")
    )
    joined = null_safe_join(edges, min_neighbours, ["peer"], "left")
    return joined.select("node", coalesce("smallest", "peer").alias("peer")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("smallest"))
    new_src = when(col("peer") == col("smallest"), col("node")).otherwise(col("peer"))
    return (
        null_safe_join(edges, min_neighbours, ["node"])
        .select(new_src.alias("node"), col("smallest").alias("peer"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["node", "peer"], "side", "id")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.max(col("side") == "node").alias("is_leaf")
    )
    return degrees.filter(col("is_leaf") & (col("links") > 1)).isEmpty()
