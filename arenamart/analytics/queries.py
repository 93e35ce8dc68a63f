"""Entry points that run the analytics reports against a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from arenamart.analytics import (
    economy,
    engagement,
    players,
    revenue,
    sessions,
    tournaments,
)
from arenamart.defaults import LAST_DAY, LAST_WEEK_START
from arenamart.facts.daily_player import fct_daily_player
from arenamart.facts.games import build_game_lifecycles
from arenamart.facts.rooms import fct_rooms
from arenamart.sources.inputs import read_events


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active players, paying players, matches and revenue."""
    return engagement.compute_daily_kpis(read_events(spark, data_dir))


def rolling_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1, 7 and 28-day active player counts and the stickiness ratio."""
    return engagement.compute_rolling_active_players(read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix for cohorts defined by first active date."""
    return engagement.compute_retention_cohorts(read_events(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value curves for cohorts defined by first active date."""
    return engagement.compute_cohort_revenue(read_events(spark, data_dir))


def player_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of new, retained, returned and lapsed players."""
    return engagement.compute_player_growth_accounting(read_events(spark, data_dir))


def return_after_losing_streak(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute the next-day return rate by losing streak length."""
    events = read_events(spark, data_dir)
    return engagement.return_after_losing_streak(
        fct_daily_player(events), events, last_day
    )


def player_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime stats for each player."""
    return players.player_lifetime(read_events(spark, data_dir))


def entry_fee_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry fee transition matrix for consecutive games."""
    return players.entry_fee_transitions(read_events(spark, data_dir))


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player session."""
    return sessions.build_player_sessions(read_events(spark, data_dir))


def spender_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue concentration by decile of paying players."""
    return economy.spender_deciles(read_events(spark, data_dir))


def purchase_after_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the player's preceding match result."""
    return economy.purchase_after_result(read_events(spark, data_dir))


def unclaimed_rewards(
    spark: SparkSession, data_dir: str, stale_before: datetime = LAST_WEEK_START
) -> DataFrame:
    """Return unclaimed coin rewards per player."""
    return economy.unclaimed_rewards(read_events(spark, data_dir), stale_before)


def revenue_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per payer: booked at purchase, recognized as coins are spent, and deferred."""
    return revenue.compute_revenue_recognition(read_events(spark, data_dir))


def coin_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily coin sources, sinks and holdings."""
    return economy.compute_coin_economy(read_events(spark, data_dir))


def games_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game entry's lifecycle from join to claim, across date boundaries."""
    return tournaments.build_cross_day_games(read_events(spark, data_dir))


def tournament_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily entry-to-claim funnel for each tournament."""
    return tournaments.compute_tournament_funnel(
        build_game_lifecycles(read_events(spark, data_dir))
    )


def tournament_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins collected and paid out by tournaments."""
    return tournaments.compute_tournament_economics(
        fct_rooms(read_events(spark, data_dir))
    )


def room_fill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filled room counts and fill time percentiles per tournament."""
    return tournaments.room_fill_times(read_events(spark, data_dir))


def concurrent_open_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently open rooms per hour."""
    return tournaments.concurrent_open_rooms(read_events(spark, data_dir))


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players per tournament and day."""
    return tournaments.build_daily_leaderboard(read_events(spark, data_dir))
