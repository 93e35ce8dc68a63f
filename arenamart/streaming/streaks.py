"""Incrementally track each player's current and longest streaks across days."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from arenamart.facts.daily_player import PLAYER_DAY_KEY
from arenamart.facts.streaks import (
    longest_streak,
    extract_match_results,
    compute_streak_lengths,
)
from arenamart.functions.times import utc_date
from arenamart.functions.values import flag, known
from arenamart.operators.joins import anti_join
from arenamart.operators.lookup import KeySet
from arenamart.scratch import materialize
from arenamart.session import run_concurrently
from arenamart.sources.tables import BatchLog, TableSpec, collect_distinct_days
from arenamart.streaming.job import LiveTableJob
from arenamart.streaming.live_table import LiveTable

_RESULT_SCHEMA = "player_id string, date_utc date, timestamp_utc timestamp, room_id string, is_win bigint"

# A player's streak state at a point in time.
_STREAK_COLUMN_TYPES = {
    "current_is_win": "bigint",
    "current_length": "bigint",
    "last_result_time": "timestamp",
    "longest_win_streak": "bigint",
    "longest_losing_streak": "bigint",
}
_STREAK_COLUMNS_DDL = ", ".join(map(" ".join, _STREAK_COLUMN_TYPES.items()))

_DAY_SUMMARIES_SPEC = TableSpec(
    name="day_summaries",
    schema=f"""
        player_id string, date_utc date, edge_runs array<struct<is_win: bigint, streak_length: bigint>>,
        last_result_time timestamp, longest_win_streak bigint, longest_losing_streak bigint,
        opening struct<{_STREAK_COLUMNS_DDL}>, closing struct<{_STREAK_COLUMNS_DDL}>
    """,
    keys=PLAYER_DAY_KEY,
    storage_day=lambda: col("date_utc"),
)


class CurrentStreaksStream(LiveTableJob):
    """Maintains one row per player with their current streak and their longest winning and losing streaks.

    A late result can split any streak, but only within its own day, so a batch re-sorts only the affected days.
    Each player-day stores a small summary and its opening streak state, from which later state is recomputed.
    Days before the batch's earliest result are not read.
    """

    spec = TableSpec(
        name="current_streaks",
        schema=f"player_id string, {_STREAK_COLUMNS_DDL}",
        keys=("player_id",),
        storage_day=lambda: utc_date("last_result_time"),
    )

    def prepare(self, events: DataFrame) -> DataFrame:
        results = extract_match_results(events).filter(
            known("player_id", "timestamp_utc")
        )
        # Derive the date from the timestamp: days must follow result order, and the booking date does not always.
        return results.withColumn("date_utc", utc_date("timestamp_utc"))

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        results_log = BatchLog(self.spark, _RESULT_SCHEMA, f"{self.folder}/results")
        summary_table = LiveTable(self.spark, _DAY_SUMMARIES_SPEC, self.folder)
        results_log.add(batch_id, batch)
        affected_keys = KeySet.of(batch, PLAYER_DAY_KEY)
        days = collect_distinct_days(affected_keys.rows)
        player_keys = affected_keys.on("player_id")
        recomputed, stored = run_concurrently(
            self.spark,
            lambda: _summarize_days(affected_keys.pick(results_log.read(days))),
            lambda: materialize(
                summary_table.read(batch_id, player_keys, min(days, default=date.max)),
                "day-summaries",
            ),
        )

        # Start from the opening state of the earliest stored day in range, or the player's current state if none.
        current_state = self.table.read(batch_id, player_keys).select(
            "player_id", lit(date.max), struct(*_STREAK_COLUMN_TYPES)
        )
        opening_state = (
            stored.select(*PLAYER_DAY_KEY, "opening")
            .union(current_state)
            .groupBy("player_id")
        )
        opening_state = opening_state.agg(
            min_by("opening", "date_utc").alias("opening")
        ).filter(known("opening"))
        summaries = anti_join(
            stored.select(*recomputed.columns), affected_keys.rows, PLAYER_DAY_KEY
        ).union(recomputed)
        upserted = summary_table.merge(
            batch_id,
            _accumulate_streaks(
                opening_state.select("player_id", "opening.*"), summaries
            ),
        )
        latest = upserted.groupBy("player_id").agg(
            max_by("closing", "date_utc").alias("closing")
        )
        return latest.select("player_id", "closing.*")


def _summarize_days(results: DataFrame) -> DataFrame:
    """Compute each player-day's longest streaks and `edge_runs` (its first and last streak, or its only one)."""
    streak = struct("is_win", "streak_length")
    streak_order = 2 * col("streak_group") - col("is_win")
    edge_runs = F.slice(
        array(min_by(streak, streak_order), max_by(streak, streak_order)),
        1,
        least(count("*"), lit(2)),
    )
    return (
        compute_streak_lengths(results, PLAYER_DAY_KEY)
        .groupBy(*PLAYER_DAY_KEY)
        .agg(
            edge_runs.alias("edge_runs"),
            F.max("last_time").alias("last_result_time"),
            longest_streak(of_wins=True).alias("longest_win_streak"),
            longest_streak(of_wins=False).alias("longest_losing_streak"),
        )
    )


def _accumulate_streaks(initial_state: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `opening` and `closing` streak state to the daily `summaries`, starting from each player's `initial_state`.

    Streaks that cross midnight are merged. The initial state is treated as a day with a null date, and each
    player-day expands to at most two rows.
    """
    current_streak = struct(
        col("current_is_win").alias("is_win"),
        col("current_length").alias("streak_length"),
    )
    initial_rows = initial_state.withColumns(
        {"date_utc": lit(None), "edge_runs": array(current_streak)}
    )
    days = summaries.union(initial_rows.select(*summaries.columns))
    edges = days.select("*", posexplode("edge_runs").alias("edge", "run")).select(
        "*", "run.*"
    )

    player_window = Window.partitionBy("player_id").orderBy("date_utc", "edge")
    is_continuation = flag(
        (col("edge") == 0) & (col("is_win") == lag("is_win").over(player_window))
    )
    edges = edges.withColumn("run_no", F.sum(1 - is_continuation).over(player_window))
    edges = edges.withColumn(
        "run_length",
        F.sum("streak_length").over(player_window.partitionBy("player_id", "run_no")),
    )

    def running_max_streak(col_name: str, is_win: int) -> Column:
        return F.max(
            greatest(col_name, when(col("is_win") == is_win, col("run_length")))
        ).over(player_window)

    longest_streaks = running_max_streak("longest_win_streak", 1), running_max_streak(
        "longest_losing_streak", 0
    )
    edges = edges.withColumn(
        "closing", struct("is_win", "run_length", "last_result_time", *longest_streaks)
    )
    end_of_day_rows = edges.filter(col("edge") == size("edge_runs") - 1)
    return end_of_day_rows.withColumn(
        "opening", lag("closing").over(player_window)
    ).filter(known("date_utc"))
