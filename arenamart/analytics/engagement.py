"""Engagement reports: active players, retention and churn.

Events are first aggregated to one row per player and day, so per-player window partitions are bounded
by the number of days rather than by event volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    weekday,
    when,
)

from arenamart.facts.daily_player import PLAYER_DAY_KEY, aggregate_player_days
from arenamart.functions.events import JOIN, PURCHASE, is_kind, on
from arenamart.functions.values import flag, known, sum_money, safe_divide, total

ROLLING_WINDOW_DAYS = (1, 7, 28)
REVENUE_HORIZON_DAYS = (1, 7, 14, 28)


def compute_daily_kpis(events: DataFrame) -> DataFrame:
    """Compute daily KPIs. A paying player is one whose revenue for the day is positive net of refunds."""
    player_days = aggregate_player_days(
        events.filter(known(*PLAYER_DAY_KEY)), ["matches_played", "revenue"]
    )
    return (
        player_days.groupBy("date_utc")
        .agg(
            count("*").alias("active_players"),
            count_if(col("revenue") > 0).alias("paying_players"),
            F.sum("matches_played").alias("matches_played"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_active", safe_divide("revenue", "active_players"))
        .withColumn("revenue_per_payer", safe_divide("revenue", "paying_players"))
    )


def compute_rolling_active_players(events: DataFrame) -> DataFrame:
    """Compute exact daily counts of active players over rolling 1, 7 and 28-day windows.

    On each date, a player is counted only under their most recent active day. This makes the counts
    additive and avoids a distinct count per window.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    next_active_date = lead("date_utc").over(
        Window.partitionBy("player_id").orderBy("date_utc")
    )
    interval_days = least(datediff(next_active_date, "date_utc"), lit(max_window_days))
    interval_counts = (
        _get_active_player_days(events)
        .select("date_utc", interval_days.alias("days"))
        .groupBy("date_utc", "days")
        .count()
    )
    days_since_active = col("age")
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("date_utc", days_since_active).alias("date_utc"))
        .agg(
            *(
                total(when(days_since_active < days, col("count"))).alias(
                    f"active_{days}d"
                )
                for days in ROLLING_WINDOW_DAYS
            )
        )
        .filter(col("active_1d") > 0)
        .withColumn(
            "stickiness", safe_divide("active_1d", f"active_{max_window_days}d")
        )
    )


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by first active date."""
    grouped = _with_cohort(_get_active_player_days(events)).groupBy(
        "cohort_date", "age_days"
    )
    # Every member is active on day 0, so the cohort's maximum daily count is its size.
    cohort_size = F.max(count("*")).over(Window.partitionBy("cohort_date"))
    cohort_counts = grouped.agg(
        cohort_size.alias("cohort_size"), count("*").alias("active_players")
    )
    return cohort_counts.withColumn(
        "retention", safe_divide("active_players", "cohort_size")
    )


def compute_cohort_revenue(events: DataFrame) -> DataFrame:
    """Compute cumulative payers and revenue per cohort and horizon, flagging horizons the data fully covers."""
    price = on(PURCHASE, "price_usd")
    player_days = (
        events.filter(known(*PLAYER_DAY_KEY))
        .groupBy(*PLAYER_DAY_KEY)
        .agg(F.sum(price).alias("revenue"), F.max(price > 0).alias("paid"))
    )
    first_purchase_date = F.min(when(col("paid"), col("date_utc"))).over(
        Window.partitionBy("player_id")
    )
    cohort_days = (
        _with_cohort(
            player_days.withColumn("converted", col("date_utc") == first_purchase_date)
        )
        .groupBy("cohort_date", "age_days", "date_utc")
        .agg(
            count("*").alias("players"),
            count_if("converted").alias("payers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    in_horizon = col("age_days") < col("horizon_days")
    # Each window partition has at most one row per calendar day.
    max_event_date = F.max(F.max("date_utc")).over(Window.partitionBy("horizon_days"))
    return (
        cohort_days.withColumn(
            "horizon_days", explode(lit(list(REVENUE_HORIZON_DAYS)).cast("array<long>"))
        )
        .groupBy("cohort_date", "horizon_days")
        .agg(
            F.max("players").alias("cohort_size"),
            total(when(in_horizon, col("payers"))).alias("payers"),
            sum_money(when(in_horizon, col("revenue"))).alias("revenue"),
            max_event_date.alias("last_logged_day"),
        )
        .withColumn("revenue_per_player", safe_divide("revenue", "cohort_size"))
        .withColumn(
            "is_complete",
            col("horizon_days") <= datediff("last_logged_day", "cohort_date") + 1,
        )
        .drop("last_logged_day")
    )


def compute_player_growth_accounting(events: DataFrame) -> DataFrame:
    """Count weekly active players as new, retained or returned, plus those who lapsed since the previous week."""
    monday = date_sub("date_utc", weekday("date_utc"))
    player_weeks = (
        events.filter(known(*PLAYER_DAY_KEY))
        .select("player_id", monday.alias("week_start"))
        .distinct()
    )
    player_window = Window.partitionBy("player_id").orderBy("week_start")
    week = col("week_start")
    next_week = date_add("week_start", 7)
    with_adjacent_weeks = player_weeks.withColumns(
        {
            "before": lag(week).over(player_window),
            "after": lead(week).over(player_window),
        }
    )

    active_status = (
        when(col("before").isNull(), "new")
        .when(col("before") == date_sub(week, 7), "retained")
        .otherwise("returned")
    )
    lapsed_status = when(~col("after").eqNullSafe(next_week), "lapsed")
    weekly_statuses = with_adjacent_weeks.select(
        stack(lit(2), week, active_status, next_week, lapsed_status).alias(
            "week_start", "status"
        )
    )

    def count_players(*statuses: str) -> Column:
        return count_if(col("status").isin(*statuses))

    return (
        weekly_statuses.groupBy("week_start")
        .agg(
            count_players("new", "retained", "returned").alias("active_players"),
            *(
                count_players(status).alias(f"{status}_players")
                for status in ("new", "retained", "returned", "lapsed")
            ),
        )
        .filter(col("active_players") > 0)
    )


def return_after_losing_streak(
    daily_player: DataFrame, events: DataFrame, last_day: date
) -> DataFrame:
    """Compute the rate at which players join a tournament the next day, by their longest daily losing streak.

    Dates on or after `last_day` are excluded because there is no data for the following day.
    """
    eligible_days = daily_player.filter(
        (col("matches_played") > 0) & (col("date_utc") < last_day)
    )
    next_day_returns = (
        events.filter(is_kind(JOIN) & known(*PLAYER_DAY_KEY))
        .select("player_id", date_sub("date_utc", 1).alias("date_utc"))
        .distinct()
        .withColumn("returned", lit(True))
    )
    return (
        eligible_days.join(next_day_returns, list(PLAYER_DAY_KEY), "left")
        .groupBy("max_losing_streak")
        .agg(
            count("*").alias("player_days"),
            count("returned").alias("returned_days"),
            avg(flag(col("returned"))).alias("return_rate"),
            sum_money("revenue").alias("revenue"),
        )
    )


def _get_active_player_days(events: DataFrame) -> DataFrame:
    return events.filter(known(*PLAYER_DAY_KEY)).select(*PLAYER_DAY_KEY).distinct()


def _with_cohort(player_days: DataFrame) -> DataFrame:
    """Add `cohort_date` (the player's first active date) and `age_days` (days since that date)."""
    with_cohort_date = player_days.withColumn(
        "cohort_date", F.min("date_utc").over(Window.partitionBy("player_id"))
    )
    return with_cohort_date.withColumn(
        "age_days", datediff("date_utc", "cohort_date").cast("long")
    )
