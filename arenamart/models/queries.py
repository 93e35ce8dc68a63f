"""Entry points that run each model on the events in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from arenamart.defaults import FORECAST_START, LAST_HISTORY_DAY
from arenamart.models import (
    demand,
    next_week,
    recommendations,
    segments,
    suspicion,
    winning,
)
from arenamart.sources.inputs import read_events


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HISTORY_DAY
) -> DataFrame:
    """Return each player's probability of entering no tournament in the week after `cutoff`."""
    return next_week.churn_scores(read_events(spark, data_dir), cutoff)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HISTORY_DAY
) -> DataFrame:
    """Return each player's probability of buying coins in the week after `cutoff`."""
    return next_week.purchase_propensity(read_events(spark, data_dir), cutoff)


def win_probability(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HISTORY_DAY
) -> DataFrame:
    """Return the win probability for each entry after `cutoff`."""
    return winning.win_probability(read_events(spark, data_dir), cutoff)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five segments by activity, wins and spending."""
    return segments.player_segments(read_events(spark, data_dir))


def tournament_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HISTORY_DAY
) -> DataFrame:
    """Recommend three tournaments per player that they had not entered by `cutoff`."""
    return recommendations.tournament_recommendations(
        read_events(spark, data_dir), cutoff
    )


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_START
) -> DataFrame:
    """Forecast hourly entries per tournament for the week starting at `cutoff`."""
    return demand.hourly_demand_forecast(read_events(spark, data_dir), cutoff)


def suspicious_player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for bot-like or cheating behaviour, with a breakdown by signal."""
    return suspicion.suspicious_player_scores(read_events(spark, data_dir))
