"""Winning and losing streaks in a player's match results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from arenamart.functions.events import CLOSE, is_kind, is_win
from arenamart.functions.values import flag, coalesce_zero
from arenamart.operators.ordered import OrderedGroups, previous_non_null, running_sum
from arenamart.scratch import materialize

# Break timestamp ties by room_id, then order losses before wins.
_RESULT_ORDER = ("timestamp_utc", "room_id", "is_win")


def extract_match_results(events: DataFrame) -> DataFrame:
    """Return one row per close event, labeled as a win or a loss."""
    close_events = events.filter(is_kind(CLOSE))
    return close_events.select(
        "player_id", "date_utc", "timestamp_utc", "room_id", is_win().alias("is_win")
    )


def assign_streak_groups(match_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate match results per key, with occurrence counts in `copies`, and assign streak groups.

    `streak_start` is 1 for a win not immediately preceded by a win. `streak_group` is its running sum, so each
    group holds one winning streak and the losses that follow it.
    """
    materialized = materialize(match_results.select(*keys, *_RESULT_ORDER), "results")
    streak_start = flag(col("is_win") > coalesce_zero("was_win"))
    ordered_groups = (
        OrderedGroups.of(materialized, keys, _RESULT_ORDER)
        .counted()
        .with_columns(was_win=previous_non_null("is_win"))
        .with_columns(streak_group=running_sum(streak_start))
    )
    return ordered_groups.rows.withColumn("streak_start", streak_start).drop("was_win")


def compute_streak_lengths(match_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per winning or losing streak for each key, with its length and first and last timestamps."""
    return (
        assign_streak_groups(match_results, keys)
        .groupBy(*keys, "streak_group", "is_win")
        .agg(
            F.sum("copies").alias("streak_length"),
            F.min("timestamp_utc").alias("first_time"),
            F.max("timestamp_utc").alias("last_time"),
        )
    )


def longest_streak(of_wins: bool) -> Column:
    """Aggregate `compute_streak_lengths` output to the longest winning or losing streak, or 0 if there is none."""
    return F.max(when(col("is_win") == int(of_wins), col("streak_length")).otherwise(0))
