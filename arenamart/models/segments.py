"""K-means player segmentation by activity, wins and spending."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    greatest,
    lit,
    log1p,
    row_number,
    stddev_pop,
)

from arenamart.analytics.players import player_lifetime
from arenamart.operators.grain import count_duplicates
from arenamart.operators.joins import null_safe_join
from arenamart.scratch import materialize, materialize_with_count
from arenamart.session import run_concurrently

NUM_SEGMENTS = 5
MEASURES = ("active_days", "rooms_joined", "rooms_won", "revenue")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_RANDOM_SEEDS = (1, 2, 3)


def player_segments(events: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each player's `segment` and its size. Segments are numbered from 0, least engaged first.

    The measures are long-tailed, so they are log-transformed and scaled to unit variance before clustering.
    """
    log_measures = (log1p(greatest(name, lit(0))).alias(name) for name in MEASURES)
    players = materialize(
        player_lifetime(events).select("player_id", *log_measures), "player-measures"
    )
    points, point_count = materialize_with_count(
        count_duplicates(players, MEASURES), "distinct-measures"
    )
    if point_count <= num_segments:
        points = points.withColumn(
            "segment", row_number().over(Window.orderBy(*MEASURES)) - 1
        )
    else:
        stddevs = players.agg(*map(stddev_pop, MEASURES)).first()
        points = _assign_clusters(points, stddevs, num_segments)
    points = points.select(*MEASURES, "copies", col("segment").cast("long"))
    segment_sizes = points.groupBy("segment").agg(F.sum("copies").alias("segment_size"))
    assignments = points.join(
        broadcast(segment_sizes), "segment"
    )  # Safe to broadcast: one row per segment.
    return null_safe_join(players, assignments, MEASURES).select(
        "player_id", "segment", "segment_size"
    )


def _assign_clusters(
    points: DataFrame, stddevs: Sequence[float], num_segments: int
) -> DataFrame:
    """Cluster the distinct points, weighted by player count, and add a `segment` column."""
    scaled_features = [
        col(name) / (stddev or 1.0)
        for name, stddev in zip(MEASURES, stddevs, strict=True)
    ]
    points = points.withColumn("features", array_to_vector(array(*scaled_features)))
    # An initialization step may find only one new centroid, so run one step per segment.
    kmeans = partial(
        KMeans,
        k=num_segments,
        initSteps=num_segments,
        weightCol="copies",
        maxIter=60,
        tol=0.005,
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(kmeans(seed=seed).fit, points) for seed in _RANDOM_SEEDS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    engagement_order = np.argsort(
        [centroid.sum() for centroid in best_model.clusterCenters()]
    ).tolist()
    return best_model.transform(points).withColumn(
        "segment", array_position(lit(engagement_order), col("prediction")) - 1
    )
