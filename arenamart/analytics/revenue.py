"""FIFO revenue recognition: purchase revenue is recognized as the purchased coins are spent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, least, lit, struct, when

from arenamart.functions.events import JOIN, PURCHASE, is_kind
from arenamart.functions.times import utc_date
from arenamart.functions.values import MONEY_TOTAL_TYPE, known, sum_money, total
from arenamart.operators.asof import asof_join
from arenamart.operators.grain import count_duplicates
from arenamart.operators.lookup import KeySet
from arenamart.operators.ordered import OrderedGroups, running_sum
from arenamart.scratch import materialize

_TRANSACTION_ORDER = ("timestamp_utc", "is_spend", "unit_price", "unit_coins")


def compute_revenue_recognition(events: DataFrame) -> DataFrame:
    """Compute booked, recognized and deferred revenue for each day a payer buys coins or spends purchased ones.

    Coins are consumed in purchase order (FIFO), so cumulative usage is an offset into the payer's purchase lots. An as-of
    join finds the lot at that offset to value the usage, which avoids joining each spend to every lot it consumes.
    """
    ledger = _build_coin_ledger(events)
    lots = ledger.filter(~col("is_spend")).select(
        "player_id",
        (col("bought") - col("coins")).alias("used"),
        "coins",
        "price",
        "paid",
    )
    payer_days = asof_join(
        materialize(_days(ledger), "payer-days"), lots, ["player_id"], "used", "lot"
    )
    cumulative_revenue = struct(
        (col("lot.paid") - col("lot.price")).cast(MONEY_TOTAL_TYPE).alias("whole_lots"),
        _coin_value(col("used") - col("lot.used")).alias("part"),
    )
    prev_cumulative_revenue = lag("position").over(
        Window.partitionBy("player_id").orderBy("event_date")
    )
    payer_days = payer_days.withColumn("position", cumulative_revenue).withColumn(
        "before", prev_cumulative_revenue
    )

    def get_delta(field: str) -> Column:
        return col(f"position.{field}") - coalesce(f"before.{field}", lit(0))

    within_lot = col("coins_used") <= col("used") - col("lot.used")
    recognized = when(within_lot, _coin_value(col("coins_used"))).otherwise(
        get_delta("whole_lots") + get_delta("part")
    )
    deferred = (
        col("paid")
        - col("lot.paid")
        + _coin_value(col("lot.used") + col("lot.coins") - col("used"))
    )
    return payer_days.select(
        "player_id",
        "event_date",
        "booked_revenue",
        "coins_used",
        recognized.alias("recognized_revenue"),
        "coins_left",
        deferred.alias("deferred_revenue"),
    )


def _build_coin_ledger(events: DataFrame) -> DataFrame:
    """Return payers' purchases and spends with running totals: coins `bought`, amount `paid` and coin `balance`."""
    events = events.filter(known("player_id", "timestamp_utc"))
    is_coin_purchase = (
        is_kind(PURCHASE) & (col("coins_claimed") > 0) & (col("price_usd") > 0)
    )
    is_spend = is_kind(JOIN) & (col("coins_spent") > 0)
    transactions = events.filter(is_coin_purchase | is_spend).select(
        "player_id",
        "timestamp_utc",
        is_kind(JOIN).alias("is_spend"),
        when(is_coin_purchase, col("price_usd")).alias("unit_price"),
        when(is_coin_purchase, col("coins_claimed"))
        .otherwise(-col("coins_spent"))
        .alias("unit_coins"),
    )
    transactions = count_duplicates(
        KeySet.of(events.filter(is_coin_purchase), ["player_id"]).pick(transactions),
        ["player_id", *_TRANSACTION_ORDER],
    )
    price = (col("unit_price") * col("copies")).cast(MONEY_TOTAL_TYPE)
    coins = col("unit_coins") * col("copies")
    transactions = materialize(
        transactions.withColumns({"price": price, "coins": coins}), "coin-moves"
    )
    ledger = OrderedGroups.of(
        transactions, ["player_id"], _TRANSACTION_ORDER
    ).with_columns(
        bought=running_sum(greatest("coins", lit(0))),
        paid=running_sum("price"),
        balance=running_sum("coins"),
    )
    return materialize(
        ledger.rows.withColumn("paid", col("paid").cast(MONEY_TOTAL_TYPE)),
        "coin-balances",
    )


def _days(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger to one row per payer and day on which coins were purchased or purchased coins were spent.

    Spending in excess of purchased coins is never charged to later lots. The cumulative overspend is the
    amount by which the running minimum balance falls below zero.
    """
    running_window = Window.partitionBy("player_id").orderBy("event_date")
    payer_days = ledger.groupBy(
        "player_id", utc_date("timestamp_utc").alias("event_date")
    ).agg(
        sum_money("price").alias("booked_revenue"),
        F.max("bought").alias("bought"),
        F.max("paid").alias("paid"),
        F.min("balance").alias("lowest"),
        total("coins").alias("change"),
    )
    overspend = -least(F.min("lowest").over(running_window), lit(0))
    payer_days = payer_days.withColumn(
        "coins_left", F.sum("change").over(running_window) + overspend
    )
    payer_days = payer_days.withColumn("used", col("bought") - col("coins_left"))
    payer_days = payer_days.withColumn(
        "coins_used", col("used") - lag("used", 1, 0).over(running_window)
    )
    return payer_days.filter((col("booked_revenue") > 0) | (col("coins_used") > 0))


def _coin_value(coins: Column) -> Column:
    """Return the prorated value of `coins` at the price of the joined `lot`."""
    return col("lot.price").cast("double") * (coins / col("lot.coins"))
