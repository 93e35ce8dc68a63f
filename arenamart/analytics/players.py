"""Player reports over the full event history: lifetime stats and entry fee transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from arenamart.functions.events import CLAIM, CLOSE, JOIN, PURCHASE, is_kind, is_win, on
from arenamart.functions.times import pack_time_value, unpack_value
from arenamart.functions.values import (
    known,
    sum_money,
    coalesce_zero,
    safe_divide,
    total,
)
from arenamart.operators.ordered import OrderedGroups, previous_non_null


def player_lifetime(events: DataFrame) -> DataFrame:
    """Return one row per player with lifetime activity, wins, coins, revenue and last known balance."""
    events = events.filter(known("player_id"))
    price = on(PURCHASE, "price_usd")
    packed_balance = when(
        known("timestamp_utc", "balance_before"),
        pack_time_value("timestamp_utc", "balance_before"),
    )
    profiles = events.groupBy("player_id").agg(
        F.min("date_utc").alias("first_date"),
        F.max("date_utc").alias("last_date"),
        count_distinct("date_utc").alias("active_days"),
        total(on(JOIN, "coins_spent")).alias("coins_spent"),
        total(on(CLAIM, "coins_claimed")).alias("coins_won"),
        sum_money(price).alias("revenue"),
        F.min(when(price > 0, col("timestamp_utc"))).alias("first_purchase_time"),
        unpack_value(F.max(packed_balance)).alias("last_balance"),
    )
    is_winning_close = is_kind(CLOSE) & (is_win() == 1)
    room_counts = (
        events.filter(known("room_id") & (is_kind(JOIN) | is_winning_close))
        .groupBy("player_id", "room_id")
        .agg(F.max(is_kind(JOIN)).alias("joined"), F.max(is_winning_close).alias("won"))
        .groupBy("player_id")
        .agg(
            count_if("joined").alias("rooms_joined"), count_if("won").alias("rooms_won")
        )
    )
    return profiles.join(room_counts, "player_id", "left").select(
        "player_id",
        "first_date",
        "last_date",
        "active_days",
        coalesce_zero("rooms_joined").alias("rooms_joined"),
        coalesce_zero("rooms_won").alias("rooms_won"),
        "coins_spent",
        "coins_won",
        "revenue",
        "first_purchase_time",
        "last_balance",
    )


def entry_fee_transitions(events: DataFrame) -> DataFrame:
    """Compute the entry fee transition matrix for each player's consecutive games, including unchanged fees."""
    join_events = events.filter(
        is_kind(JOIN) & known("player_id", "room_id", "timestamp_utc", "entry_fee")
    )
    entries = join_events.groupBy("player_id", "room_id").agg(
        F.min("timestamp_utc").alias("timestamp_utc"),
        F.min("entry_fee").alias("to_fee"),
    )
    ordered_entries = OrderedGroups.of(
        entries, ["player_id"], ["timestamp_utc", "room_id"], like=join_events
    )
    return (
        ordered_entries.with_columns(from_fee=previous_non_null("to_fee"))
        .rows.filter(known("from_fee"))
        .groupBy("from_fee", "to_fee")
        .agg(count("*").alias("moves"), count_distinct("player_id").alias("players"))
        .withColumn(
            "share",
            safe_divide("moves", F.sum("moves").over(Window.partitionBy("from_fee"))),
        )
    )
