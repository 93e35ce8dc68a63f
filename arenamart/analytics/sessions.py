"""Sessionization of player activity with a 30-minute inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag

from arenamart.functions.events import CLOSE, JOIN, PURCHASE, is_kind, on
from arenamart.functions.times import MINUTE, period_number, seconds_between, shift_time
from arenamart.functions.values import flag, known, sum_money, coalesce_zero, total
from arenamart.operators.joins import null_safe_join
from arenamart.scratch import materialize

SESSION_GAP = 30 * MINUTE


def build_player_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with rooms joined, revenue and time since the previous session."""
    session_key = ["player_id", "session_no"]
    spans = materialize(
        _assign_session_numbers(build_activity_spans(events)), "activity-spans"
    )
    previous_end = lag("end_time").over(
        Window.partitionBy("player_id").orderBy("session_no")
    )
    sessions = spans.groupBy(*session_key).agg(*_session_aggregations())
    sessions = sessions.withColumn(
        "pause_seconds", seconds_between(previous_end, "start_time")
    )

    join_events = (
        _filter_activity_events(events)
        .filter(is_kind(JOIN) & known("room_id"))
        .select("player_id", "slot", "room_id")
    )
    rooms_by_session = null_safe_join(
        join_events, spans, ["player_id", "slot"]
    ).groupBy(*session_key)
    sessions = sessions.join(
        rooms_by_session.agg(count_distinct("room_id").alias("rooms_joined")),
        session_key,
        "left",
    )
    rooms_joined = coalesce_zero("rooms_joined").alias("rooms_joined")
    return sessions.select(
        *session_key,
        "start_time",
        "end_time",
        "event_count",
        rooms_joined,
        "revenue",
        "pause_seconds"
    )


def build_activity_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate each player's activity into time buckets (`slot`) of length `SESSION_GAP`.

    Events in the same bucket always belong to the same session, so sessionization processes at most
    48 rows per player and day, regardless of event volume.
    """
    return (
        _filter_activity_events(events)
        .groupBy("player_id", "slot")
        .agg(
            F.min("timestamp_utc").alias("start_time"),
            F.max("timestamp_utc").alias("end_time"),
            count("*").alias("event_count"),
            count_if(is_kind(JOIN)).alias("joins"),
            sum_money(on(PURCHASE, "price_usd")).alias("revenue"),
        )
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge activity spans into sessions. Spans may overlap, and the output can be merged again as spans."""
    return (
        _assign_session_numbers(spans)
        .groupBy("player_id", "session_no")
        .agg(*_session_aggregations())
        .drop("session_no")
    )


def _filter_activity_events(events: DataFrame) -> DataFrame:
    """Keep player-initiated events and add their `slot`. Close events are excluded because the server emits them."""
    player_events = events.filter(
        known("player_id", "timestamp_utc") & ~col("event_name").eqNullSafe(CLOSE)
    )
    return player_events.withColumn("slot", period_number("timestamp_utc", SESSION_GAP))


def _assign_session_numbers(spans: DataFrame) -> DataFrame:
    player_window = Window.partitionBy("player_id").orderBy("start_time")
    last_activity_time = F.max("end_time").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = flag(
        col("start_time") < shift_time(last_activity_time, SESSION_GAP)
    )
    return spans.withColumn(
        "session_no", F.sum(1 - is_same_session).over(player_window)
    )


def _session_aggregations() -> list[Column]:
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        total("event_count").alias("event_count"),
        total("joins").alias("joins"),
        sum_money("revenue").alias("revenue"),
    ]
