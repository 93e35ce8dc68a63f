"""Player ranking by weighted PageRank on a graph with edges from losers to winners."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    stack,
    try_divide,
)

from arenamart.functions.values import coalesce_zero, total
from arenamart.operators.joins import null_safe_join
from arenamart.operators.ordered import OrderedGroups, running_sum
from arenamart.opponents.meetings import head_to_head_records
from arenamart.opponents.seats import (
    MAX_REGULAR_ROOM_SIZE,
    PAIR_KEYS,
    as_pair_side,
    standings,
)
from arenamart.scratch import materialize, materialize_with_count

DAMPING_FACTOR = 0.85
NUM_ITERATIONS = 20

_PAIRS_PER_TASK = 8_000_000


def player_win_rank(
    events: DataFrame,
    iterations: int = NUM_ITERATIONS,
    ordinary_size: int = MAX_REGULAR_ROOM_SIZE,
) -> DataFrame:
    """Return `win_rank` (summing to 1) and the distinct `opponents_beaten` count for each player with a final place.

    Each iteration splits a player's rank evenly across their defeats, counting one defeat per better-placed
    player per room. The rank of undefeated players (dangling nodes) is distributed evenly across all players.
    """
    players, player_count, seats = _encode_player_ids(events)
    regular_seats = seats.filter(col("room_size") <= ordinary_size)
    large_room_seats = seats.filter(col("room_size") > ordinary_size)

    wins = _count_wins_by_pair(regular_seats)
    inflow_fns = []
    if large_room_seats.isEmpty():
        beaten_counts = wins.groupBy(col("player_a").alias("player_id")).agg(
            count("*").alias("beaten")
        )
    else:
        inflow_fns.append(partial(_inflow_by_place, large_room_seats))
        beaten_counts = _count_distinct_opponents_beaten(seats, ordinary_size)

    with _partitioned_by_loser(wins) as partitioned_wins:
        inflow_fns.append(partial(_inflow_by_pair, partitioned_wins))
        ranks = _page_rank(
            players.select("player_id", "defeats"), player_count, inflow_fns, iterations
        )
    ranked_players = players.join(ranks, "player_id").join(
        beaten_counts, "player_id", "left"
    )
    return ranked_players.select(
        col("name").alias("player_id"),
        "win_rank",
        coalesce_zero("beaten").alias("opponents_beaten"),
    )


def _encode_player_ids(events: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Return the players, player count and seats with numeric surrogate IDs, which shuffle faster than strings."""
    seats = standings(events).select(
        "room_id", "room_size", "place", "wins", "defeats", "player_id"
    )
    seats = materialize(seats.withColumnRenamed("player_id", "name"), "standings")
    players = seats.groupBy("name").agg(F.sum("defeats").alias("defeats"))
    players, player_count = materialize_with_count(
        players.withColumn("player_id", monotonically_increasing_id()), "players"
    )
    seats = seats.join(players.select("name", "player_id"), "name").drop("name")
    return players, player_count, materialize(seats, "numbered-seats")


def _page_rank(
    players: DataFrame,
    player_count: int,
    inflow_fns: Sequence[Callable[[DataFrame], DataFrame]],
    iterations: int,
) -> DataFrame:
    """Run PageRank. Each of `inflow_fns` maps the players' rank per defeat (`share`) to the winners' `inflow`."""
    uniform_weight = 1 / max(player_count, 1)
    ranks = players.withColumn("win_rank", lit(uniform_weight))
    for _ in range(iterations):
        # Avoid a broadcast join, which would send every player's share through the driver on each iteration.
        shares = ranks.select(
            "player_id", try_divide("win_rank", "defeats").alias("share")
        ).hint("shuffle_hash")
        dangling_rank = (
            ranks.filter(col("defeats") == 0).agg(total("win_rank")).scalar()
        )
        contributions = players.withColumn("inflow", dangling_rank * uniform_weight)
        for inflow_fn in inflow_fns:
            contributions = contributions.unionByName(
                inflow_fn(shares), allowMissingColumns=True
            )
        win_rank = (1 - DAMPING_FACTOR) * uniform_weight + DAMPING_FACTOR * F.sum(
            "inflow"
        )
        ranks = contributions.groupBy("player_id").agg(
            F.max("defeats").alias("defeats"), win_rank.alias("win_rank")
        )
        ranks = materialize(ranks, "win-ranks")
    return ranks


def _count_wins_by_pair(regular_seats: DataFrame) -> DataFrame:
    """Count the `rooms` in which `player_a` beat `player_b`."""
    meetings = as_pair_side(regular_seats, "a", "place").join(
        as_pair_side(regular_seats, "b", "place"), "room_id"
    )
    wins = (
        meetings.filter(col("place_a") < col("place_b"))
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("rooms"))
    )
    return materialize(wins, "wins")


@contextmanager
def _partitioned_by_loser(wins: DataFrame) -> Iterator[DataFrame]:
    """Yield `wins` repartitioned by loser and persisted, so each iteration's join shuffles only the shares."""
    num_partitions = max(
        wins.sparkSession.sparkContext.defaultParallelism,
        -(-wins.count() // _PAIRS_PER_TASK),
    )
    partitioned_wins = wins.repartition(num_partitions, "player_b").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        partitioned_wins.count()
        yield partitioned_wins
    finally:
        partitioned_wins.unpersist()


def _inflow_by_pair(wins: DataFrame, shares: DataFrame) -> DataFrame:
    wins_with_shares = wins.join(
        shares.withColumnRenamed("player_id", "player_b"), "player_b"
    )
    return wins_with_shares.select(
        col("player_a").alias("player_id"),
        (col("share") * col("rooms")).alias("inflow"),
    )


def _inflow_by_place(seats: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute each seat's inflow from worse-placed players in its room, using a running sum to avoid a self-join."""
    place_totals = (
        seats.join(shares, "player_id")
        .groupBy("room_id", "wins")
        .agg(total("share").alias("paid"))
    )
    ordered_by_wins = OrderedGroups.of(place_totals, ["room_id"], ["wins"], like=seats)
    place_totals = ordered_by_wins.with_columns(paid_so_far=running_sum("paid")).rows
    inflow = col("paid_so_far") - col("paid")
    return null_safe_join(
        seats, place_totals.hint("merge"), ["room_id", "wins"]
    ).select("player_id", inflow.alias("inflow"))


def _count_distinct_opponents_beaten(seats: DataFrame, ordinary_size: int) -> DataFrame:
    """Count distinct opponents `beaten` as total wins minus repeat wins, so only pairs that meet again are needed."""
    unpivoted_wins = stack(lit(2), "player_a", "a_ahead", "player_b", "b_ahead").alias(
        "player_id", "ahead"
    )
    repeat_wins = (
        head_to_head_records(seats, "place", 2, ordinary_size)
        .select(unpivoted_wins)
        .filter(col("ahead") > 1)
    )
    win_counts = seats.select("player_id", "wins").union(
        repeat_wins.select("player_id", 1 - col("ahead"))
    )
    return win_counts.groupBy("player_id").agg(F.sum("wins").alias("beaten"))
