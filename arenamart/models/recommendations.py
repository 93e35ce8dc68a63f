"""Tournament recommendations based on popularity among players with the same favourite tournament."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
)

from arenamart.functions.events import JOIN, is_kind
from arenamart.functions.values import known
from arenamart.operators.joins import anti_join
from arenamart.scratch import materialize, materialize_with_count

NUM_RECOMMENDATIONS = 3

# Weight of the global popularity prior, as a pseudo-count of players with the same favourite.
_PRIOR_PLAYERS = 20
_INTERACTION_KEYS = ("player_id", "tournament_id")


def tournament_recommendations(
    events: DataFrame, cutoff: date, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the `top_k` tournaments not yet entered by each player with a join by `cutoff`.

    For a player who has entered n tournaments, the best new ones are within the first n + `top_k` of a ranking.
    Only those candidates are looked up, so the cost scales with the history rather than players times tournaments.
    """
    join_events = events.filter(
        is_kind(JOIN) & known(*_INTERACTION_KEYS) & (col("date_utc") <= cutoff)
    )
    interactions = materialize(
        join_events.groupBy(*_INTERACTION_KEYS).agg(count("*").alias("joins")),
        "tried-tournaments",
    )
    favourite = max_by("tournament_id", struct("joins", "tournament_id"))
    players, player_count = materialize_with_count(
        interactions.groupBy("player_id").agg(
            favourite.alias("favourite"), count("*").alias("tried")
        ),
        "favourites",
    )

    prior = count("*") * _PRIOR_PLAYERS / max(player_count, 1)
    global_ranking = _rank_tournaments(
        interactions.groupBy("tournament_id").agg(prior.alias("appeal")), []
    )
    cohort_scores = (
        interactions.join(players, "player_id")
        .groupBy("favourite", "tournament_id")
        .agg(count("*").alias("fans"))
    )
    cohort_scores = cohort_scores.join(global_ranking, "tournament_id").withColumn(
        "appeal", col("fans") + col("appeal")
    )
    cohort_ranking = _rank_tournaments(cohort_scores, ["favourite"])

    lookup_ranks = players.withColumn(
        "rank", explode(sequence(lit(1), col("tried") + top_k))
    )
    candidates = (
        lookup_ranks.join(cohort_ranking, ["favourite", "rank"])
        .unionByName(
            lookup_ranks.join(global_ranking, "rank"), allowMissingColumns=True
        )
        .groupBy(*_INTERACTION_KEYS)
        .agg(F.max("appeal").alias("appeal"))
    )
    ranked = anti_join(candidates, interactions, _INTERACTION_KEYS).withColumn(
        "place", _rank_by_appeal(["player_id"])
    )
    return ranked.filter(col("place") <= top_k).select(
        "player_id", col("place").cast("long"), "tournament_id"
    )


def _rank_tournaments(scores: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    return materialize(
        scores.withColumn("rank", _rank_by_appeal(partition_keys)), "tournament-ranking"
    )


def _rank_by_appeal(partition_keys: Sequence[str]) -> Column:
    """Rank by descending `appeal`. Each window partition holds at most one row per tournament."""
    return row_number().over(
        Window.partitionBy(*partition_keys).orderBy(desc("appeal"), "tournament_id")
    )
