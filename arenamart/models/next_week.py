"""Churn and purchase propensity models for the week after a cutoff.

Both models train on the last week of history: features are computed as of one week before the cutoff, and
labels come from the player's activity between then and the cutoff.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, log1p, when

from arenamart.facts.daily_player import PLAYER_DAY_KEY
from arenamart.functions.events import CLOSE, JOIN, PURCHASE, is_kind, is_win, on
from arenamart.functions.values import as_column, flag, known, total
from arenamart.models.classifier import fit_probability
from arenamart.scratch import materialize

HORIZON_DAYS = 7

# Half-lives for the exponential decay of activity features.
_SHORT_HALF_LIFE_DAYS = 2
_LONG_HALF_LIFE_DAYS = 10


def churn_scores(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn probability and actual outcome for each player with a join by `cutoff`.

    A player has churned if they have no joins in the following week.
    """
    features = _activity_features() | {
        "idle_since_join": log1p(
            F.min(_in_history(when(col("joins") > 0, col("age"))))
        ),
        "win_rate": (total(_in_history("wins")) + 1)
        / (total(_in_history("joins")) + 4),
    }
    return _fit_and_predict(
        _aggregate_player_days(events, cutoff),
        cutoff,
        features,
        is_eligible=total(_in_history("joins")) > 0,
        outcome=total(_in_horizon("joins")) == 0,
    ).toDF("player_id", "churn_probability", "churned")


def purchase_propensity(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the next-week purchase probability and actual outcome for each player seen by `cutoff`."""
    features = _activity_features() | {
        "has_bought": flag(total(_in_history("purchases")) > 0),
        "recent_purchases": _log_decayed_sum(col("purchases"), _SHORT_HALF_LIFE_DAYS),
        "purchases": _log_decayed_sum(col("purchases"), _LONG_HALF_LIFE_DAYS),
    }
    return _fit_and_predict(
        _aggregate_player_days(events, cutoff),
        cutoff,
        features,
        is_eligible=F.max("age") >= 0,
        outcome=total(_in_horizon("purchases")) > 0,
    ).toDF("player_id", "purchase_probability", "purchased")


def _fit_and_predict(
    player_days: DataFrame,
    cutoff: date,
    features: Mapping[str, Column],
    is_eligible: Column,
    outcome: Column,
) -> DataFrame:
    """Train on a snapshot from one week before `cutoff`, then score eligible players as of `cutoff`.

    `features`, `is_eligible` and `outcome` are aggregate expressions over one player's daily rows. They may
    reference `age`, the number of days before the snapshot date.
    """

    def build_snapshot(as_of: date) -> DataFrame:
        with_age = player_days.withColumn(
            "age", datediff(lit(as_of), "date_utc")
        ).filter(col("age") >= -HORIZON_DAYS)
        aggregates = features | {"is_eligible": is_eligible, "outcome": flag(outcome)}
        players = with_age.groupBy("player_id").agg(
            *(column.alias(name) for name, column in aggregates.items())
        )
        return players.filter("is_eligible")

    probability = fit_probability(
        build_snapshot(cutoff - timedelta(days=HORIZON_DAYS)), list(features), "outcome"
    )
    return build_snapshot(cutoff).select("player_id", probability, "outcome")


def _aggregate_player_days(events: DataFrame, cutoff: date) -> DataFrame:
    player_events = events.filter(
        known("player_id") & (col("date_utc") <= cutoff + timedelta(days=HORIZON_DAYS))
    )
    player_days = player_events.groupBy(*PLAYER_DAY_KEY).agg(
        count_if(is_kind(JOIN)).alias("joins"),
        total(on(CLOSE, is_win())).alias("wins"),
        count_if(on(PURCHASE, "price_usd") > 0).alias("purchases"),
    )
    return materialize(player_days, "player-activity")


def _activity_features() -> dict[str, Column]:
    return {
        "idle_days": log1p(F.min(_in_history("age"))),
        "tenure": log1p(F.max(_in_history("age"))),
        "recent_days": _log_decayed_sum(lit(1), _SHORT_HALF_LIFE_DAYS),
        "active_days": _log_decayed_sum(lit(1), _LONG_HALF_LIFE_DAYS),
        "recent_joins": _log_decayed_sum(col("joins"), _SHORT_HALF_LIFE_DAYS),
        "all_joins": _log_decayed_sum(col("joins"), _LONG_HALF_LIFE_DAYS),
    }


def _log_decayed_sum(count: Column, half_life_days: int) -> Column:
    return log1p(total(_in_history(count * F.pow(0.5, col("age") / half_life_days))))


def _in_history(value: Column | str) -> Column:
    return when(col("age") >= 0, as_column(value))


def _in_horizon(column_name: str) -> Column:
    return when(col("age") < 0, col(column_name))
