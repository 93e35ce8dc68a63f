"""Streaming tables of player activity: traffic per tournament, sessions and unfinished games."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
)

from arenamart.analytics.sessions import SESSION_GAP, build_activity_spans, merge_spans
from arenamart.functions.events import CLAIM, FINISH, JOIN, PURCHASE, is_kind, on
from arenamart.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    shift_time,
    utc_date,
)
from arenamart.functions.values import known, sum_money, total
from arenamart.operators.grain import collapse_to_grain
from arenamart.operators.joins import null_safe_join
from arenamart.operators.lookup import KeySet
from arenamart.scratch import materialize, materialize_with_count
from arenamart.sources.tables import BatchLog, TableSpec, collect_distinct_days
from arenamart.sources.window import LOOKBACK_HOURS
from arenamart.streaming.job import LiveTableJob

FINISH_DEADLINE = 15 * MINUTE


class WindowActivityStream(LiveTableJob):
    """Traffic and coin metrics per tournament, in two-hour windows that slide by one hour.

    The window end is inclusive, as in a refresh window and unlike Spark's `window`.
    """

    spec = TableSpec(
        name="window_activity",
        schema="""
            window_start timestamp, tournament_id string, event_count bigint, joins bigint,
            coins_sunk bigint, coins_won bigint, revenue decimal(28,2)
        """,
        keys=("window_start", "tournament_id"),
    )

    def prepare(self, events: DataFrame) -> DataFrame:
        event_hour = floor_time("timestamp_utc", HOUR)
        window_starts = array(
            *(
                shift_time(event_hour, -hours * HOUR)
                for hours in range(LOOKBACK_HOURS + 1)
            )
        )
        return (
            events.withColumn("window_start", explode(window_starts))
            .filter(
                col("timestamp_utc")
                <= shift_time("window_start", LOOKBACK_HOURS * HOUR)
            )
            .groupBy(*self.spec.keys)
            .agg(
                count("*").alias("event_count"),
                count_if(is_kind(JOIN)).alias("joins"),
                total(on(JOIN, "coins_spent")).alias("coins_sunk"),
                total(on(CLAIM, "coins_claimed")).alias("coins_won"),
                sum_money(on(PURCHASE, "price_usd")).alias("revenue"),
            )
        )


class SessionsStream(LiveTableJob):
    """Player sessions, including open ones. A late event that closes an inactivity gap merges two sessions.

    The stored sessions are the only state: each micro-batch is merged into its players' sessions. The table is
    partitioned by session end date, so partitions before the batch's earliest event, less the session gap, are pruned.
    """

    spec = TableSpec(
        name="sessions",
        schema="""
            player_id string, start_time timestamp, end_time timestamp, event_count bigint, joins bigint,
            revenue decimal(28,2)
        """,
        keys=("player_id", "end_time"),
        storage_day=lambda: utc_date("end_time"),
    )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        stored = materialize(self._within_reach(batch, batch_id), "sessions")
        merged = merge_spans(
            stored.unionByName(build_activity_spans(batch).drop("slot"))
        )
        # Emit sessions whose event count changed, and mark stored sessions as deleted if their key no longer exists.
        event_count = col("event_count")
        joined = merged.join(
            stored.select(*self.spec.keys, event_count.alias("stored_count")),
            list(self.spec.keys),
            "full",
        )
        return joined.filter(~event_count.eqNullSafe(col("stored_count"))).withColumn(
            "deleted", event_count.isNull()
        )

    def _within_reach(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch players' stored sessions, except those that timed out by the player's earliest new event."""
        first_event_times = batch.groupBy("player_id").agg(
            F.min("timestamp_utc").alias("earliest")
        )
        first_event_times, player_count = materialize_with_count(
            first_event_times, "session-reach"
        )
        (first_day,) = first_event_times.agg(
            utc_date(shift_time(F.min("earliest"), -SESSION_GAP))
        ).first()
        stored = self.table.read(
            batch_id,
            KeySet(first_event_times.select("player_id"), player_count),
            first_day or date.max,
        )
        is_merge_candidate = col("earliest") < shift_time("end_time", SESSION_GAP)
        return null_safe_join(
            stored, first_event_times, ["player_id"], "left_semi", is_merge_candidate
        )


class UnfinishedGamesStream(LiveTableJob):
    """Entries with no finish event within 15 minutes of joining, such as crashes and abandoned games.

    Stream state holds each entry's first join and its first and last finish, so a batch looks up only its own entries.
    That resolves all but the rare entry with finishes both before the join and after the deadline. For those, the first
    and last finish per 15-minute bucket are logged by day: the window covers one bucket's end and the next one's start.
    """

    spec = TableSpec(
        name="unfinished_games",
        schema="player_id string, room_id string, joined_time timestamp, coins_spent bigint",
        keys=("player_id", "room_id"),
    )
    _QUARTERS = "player_id string, room_id string, first_finish timestamp, last_finish timestamp, date_utc date"
    _COMBINERS = {
        "joined_time": F.min,
        "coins_spent": F.max,
        "first_finish": F.min,
        "last_finish": F.max,
    }

    def prepare(self, events: DataFrame) -> DataFrame:
        """Aggregate to one row per entry (null `quarter`), plus one per 15-minute bucket in which it has a finish."""
        buckets = array(
            lit(None), on(FINISH, period_number("timestamp_utc", FINISH_DEADLINE))
        )
        entry_events = events.filter(
            is_kind(JOIN, FINISH) & known(*self.spec.keys, "timestamp_utc")
        ).select(
            *self.spec.keys,
            explode(array_distinct(buckets)).alias("quarter"),
            on(JOIN, "timestamp_utc").alias("joined_time"),
            on(JOIN, "coins_spent").alias("coins_spent"),
            on(FINISH, "timestamp_utc").alias("first_finish"),
            on(FINISH, "timestamp_utc").alias("last_finish"),
        )
        return collapse_to_grain(
            entry_events, [*self.spec.keys, "quarter"], self._COMBINERS
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        batch = materialize(batch, "entries")
        bucket_log = BatchLog(self.spark, self._QUARTERS, f"{self.folder}/quarters")
        bucket_log.add(
            batch_id,
            batch.filter(known("quarter")).withColumn(
                "date_utc", utc_date("first_finish")
            ),
        )

        joined_time = col("joined_time")
        deadline = shift_time("joined_time", FINISH_DEADLINE)
        finished_in_time = col("first_finish").between(joined_time, deadline) | col(
            "last_finish"
        ).between(joined_time, deadline)
        entries = batch.filter(col("quarter").isNull() & known("joined_time"))
        unresolved = entries.filter(
            (col("first_finish") < joined_time) & (col("last_finish") > deadline)
        )
        if days := collect_distinct_days(
            unresolved, explode(array(utc_date(joined_time), utc_date(deadline)))
        ):
            logged_finishes = null_safe_join(
                unresolved.select(*self.spec.columns),
                bucket_log.read(days),
                self.spec.keys,
            )
            entries = entries.unionByName(logged_finishes, allowMissingColumns=True)
        return entries.groupBy(*self.spec.columns).agg(
            (count_if(finished_in_time) > 0).alias("deleted")
        )
