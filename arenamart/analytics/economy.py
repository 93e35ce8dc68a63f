"""Game economy reports: spender segments, purchase timing, unclaimed rewards and coin supply."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    last,
    least,
    sequence,
    when,
)

from arenamart.facts.daily_player import PLAYER_DAY_KEY
from arenamart.facts.streaks import extract_match_results
from arenamart.functions.events import CLAIM, CLOSE, JOIN, PURCHASE, is_kind, on
from arenamart.functions.times import pack_time_value, unpack_value, utc
from arenamart.functions.values import (
    known,
    sum_money,
    coalesce_zero,
    integer_divide,
    safe_divide,
    total,
)
from arenamart.operators.asof import asof_join
from arenamart.operators.ranks import cumulative_distribution

DECILES = 10


def spender_deciles(events: DataFrame) -> DataFrame:
    """Split paying players into deciles, highest spenders first, and aggregate revenue per decile.

    Players with equal revenue are interchangeable, so only distinct amounts are ranked. Tied players are
    then allocated across the deciles that their rank range overlaps.
    """
    payers = (
        events.filter(is_kind(PURCHASE) & known("player_id"))
        .groupBy("player_id")
        .agg(sum_money("price_usd").alias("amount"))
        .filter(col("amount") > 0)
    )
    payer_count = col("group_size")
    decile = col("decile")
    start_rank = payer_count - col("at_or_below")
    end_rank = start_rank + col("tied")

    def get_decile(rank: Column) -> Column:
        return 1 + integer_divide(DECILES * rank, payer_count)

    def get_end_rank(decile_number: Column) -> Column:
        return integer_divide(decile_number * payer_count + DECILES - 1, DECILES)

    allocations = (
        cumulative_distribution(payers, [], "amount")
        .withColumn(
            "decile",
            explode(sequence(get_decile(start_rank), get_decile(end_rank - 1))),
        )
        .withColumn(
            "players",
            least(end_rank, get_end_rank(decile))
            - greatest(start_rank, get_end_rank(decile - 1)),
        )
        .filter(col("players") > 0)
    )
    deciles = allocations.groupBy("decile").agg(
        F.sum("players").alias("players"),
        sum_money(col("amount") * col("players")).alias("revenue"),
        F.min("amount").alias("min_revenue"),
        F.max("amount").alias("max_revenue"),
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return deciles.withColumn(
        "cumulative_share",
        safe_divide(
            F.sum("revenue").over(running_window), F.sum("revenue").over(full_window)
        ),
    )


def purchase_after_result(events: DataFrame) -> DataFrame:
    """As-of join each purchase to the player's latest match result, to compare spending after wins and losses."""
    purchases = events.filter(is_kind(PURCHASE)).select(
        "player_id", "timestamp_utc", "price_usd", "balance_before"
    )
    results = extract_match_results(events).select(
        "player_id", "timestamp_utc", "room_id", "is_win"
    )
    last_result = col("last")
    return asof_join(purchases, results, ["player_id"], "timestamp_utc", "last").select(
        "player_id",
        col("timestamp_utc").alias("purchase_time"),
        "price_usd",
        "balance_before",
        last_result["room_id"].alias("last_room_id"),
        last_result["timestamp_utc"].alias("last_result_time"),
        when(last_result.isNull(), "none")
        .when(last_result["is_win"] == 1, "win")
        .otherwise("loss")
        .alias("last_result"),
    )


def unclaimed_rewards(events: DataFrame, stale_before: datetime) -> DataFrame:
    """Aggregate unclaimed rewards per player. Coins won before `stale_before` are also reported as stale."""
    rewards = (
        events.filter(is_kind(CLOSE, CLAIM) & known("player_id", "room_id"))
        .groupBy("player_id", "room_id")
        .agg(
            F.max(on(CLOSE, "reward")).alias("prize"),
            F.max(on(CLOSE, "timestamp_utc")).alias("won_at"),
            F.max(is_kind(CLAIM)).alias("claimed"),
        )
    )
    return (
        rewards.filter((col("prize") > 0) & ~col("claimed"))
        .groupBy("player_id")
        .agg(
            count("*").alias("rooms"),
            F.sum("prize").alias("coins"),
            F.min("won_at").alias("oldest_time"),
            total(when(col("won_at") < utc(stale_before), col("prize"))).alias(
                "stale_coins"
            ),
        )
    )


def compute_coin_economy(events: DataFrame) -> DataFrame:
    """Compute daily coin sources, sinks and total player holdings, to monitor inflation.

    Holdings are a running sum of balance deltas, which avoids forward-filling rows for inactive players.
    """
    flows = {
        "coins_won": on(CLAIM, "coins_claimed"),
        "coins_bought": on(PURCHASE, "coins_claimed"),
        "coins_other": when(is_kind(CLAIM, PURCHASE), None).otherwise(
            col("coins_claimed")
        ),
        "coins_sunk": on(JOIN, "coins_spent"),
    }
    packed_balance = when(
        known("balance_before"), pack_time_value("timestamp_utc", "balance_before")
    )
    player_days = (
        events.filter(known(*PLAYER_DAY_KEY))
        .groupBy(*PLAYER_DAY_KEY)
        .agg(
            *(F.sum(flow).alias(name) for name, flow in flows.items()),
            unpack_value(F.max(packed_balance)).alias("balance")
        )
    )
    # Both windows have at most one row per calendar day in each partition.
    prior_days_window = (
        Window.partitionBy("player_id")
        .orderBy("date_utc")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    balance_delta = col("balance") - coalesce_zero(
        last("balance", ignorenulls=True).over(prior_days_window)
    )
    daily_totals = (
        player_days.withColumn("change", balance_delta)
        .groupBy("date_utc")
        .agg(*(total(name).alias(name) for name in (*flows, "change")))
    )
    net_flow = (
        col("coins_won") + col("coins_bought") + col("coins_other") - col("coins_sunk")
    )
    coins_held = F.sum("change").over(Window.orderBy("date_utc"))
    return daily_totals.select(
        "date_utc", *flows, net_flow.alias("net_flow"), coins_held.alias("coins_held")
    )
