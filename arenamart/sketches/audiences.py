"""Approximate distinct player counts and audience overlap for tournaments, using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from arenamart.analytics.engagement import ROLLING_WINDOW_DAYS
from arenamart.functions.events import JOIN, is_kind
from arenamart.functions.values import known
from arenamart.operators.ordered import OrderedGroups, running_sum
from arenamart.scratch import materialize
from arenamart.sources.tables import TableSpec

# 2^15 registers: at most 32 KB per sketch, and a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

DAILY_AUDIENCES = TableSpec(
    name="daily_audiences",
    schema="tournament_id string, date_utc date, players binary",
    keys=("tournament_id", "date_utc"),
)


def daily_audiences(events: DataFrame) -> DataFrame:
    """Build an HLL sketch of players per tournament and day. Each day's rows depend only on that day's events."""
    valid_events = events.filter(known(*DAILY_AUDIENCES.keys, "player_id"))
    return valid_events.groupBy(*DAILY_AUDIENCES.keys).agg(
        _player_sketch().alias("players")
    )


def approx_active_players(audiences: DataFrame) -> DataFrame:
    """Estimate each tournament's rolling 1-, 7- and 28-day active players using only stored `daily_audiences`."""
    age_days = col("age")

    def estimate_active_players(window_days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(age_days < window_days, col("players")))
        )

    return (
        audiences.withColumn("age", explode(lit(list(range(max(ROLLING_WINDOW_DAYS))))))
        .groupBy("tournament_id", date_add("date_utc", age_days).alias("date_utc"))
        .agg(
            *(
                estimate_active_players(days).alias(f"players_{days}d")
                for days in ROLLING_WINDOW_DAYS
            )
        )
        .filter(col("players_1d") > 0)
    )


def approx_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the sizes of the union and intersection of players for each pair of tournaments.

    Only the sketches are merged, once per output row, which avoids a player-level self-join.
    """
    join_events = events.filter(is_kind(JOIN) & known("tournament_id", "player_id"))
    audiences = materialize(
        join_events.groupBy("tournament_id").agg(_player_sketch().alias("players")),
        "audiences",
    )
    numbered = (
        OrderedGroups.of(audiences, [], ["tournament_id"])
        .with_columns(number=running_sum(lit(1)))
        .rows
    )
    audiences_a = numbered.toDF("tournament_a", "players_a", "number_a")
    audiences_b = numbered.toDF("tournament_b", "players_b", "number_b").filter(
        col("number_b") > 1
    )
    pairs = audiences_b.withColumn(
        "number_a", explode(sequence(lit(1), col("number_b") - 1))
    )

    size_a = hll_sketch_estimate("players_a")
    size_b = hll_sketch_estimate("players_b")
    union_size = hll_sketch_estimate(hll_union("players_a", "players_b"))
    intersection_size = greatest(
        lit(0), least(size_a + size_b - union_size, size_a, size_b, union_size)
    )
    return pairs.join(audiences_a, "number_a").select(
        "tournament_a",
        "tournament_b",
        union_size.alias("either_players"),
        intersection_size.alias("shared_players"),
    )


def _player_sketch() -> Column:
    """Aggregate player IDs into an HLL sketch. IDs are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64("player_id"), _HLL_LG_CONFIG_K)
