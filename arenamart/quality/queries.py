"""Predefined data quality checks and audits over a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from arenamart.defaults import HOURLY_RUN_TIME
from arenamart.facts.daily_player import (
    FCT_DAILY_PLAYER,
    fct_daily_player,
    aggregate_player_days,
)
from arenamart.facts.games import FCT_GAMES, fct_games, build_game_lifecycles
from arenamart.facts.rooms import FCT_ROOMS, fct_rooms
from arenamart.functions.events import GAME_STAGES, JOIN, is_kind
from arenamart.quality import audits, checks, profile
from arenamart.sources.inputs import read_events
from arenamart.sources.window import RefreshWindow


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with a null date or, for rooms, a null room ID."""
    events = read_events(spark, data_dir)
    return checks.not_null_failures(
        {
            FCT_DAILY_PLAYER.name: fct_daily_player(events),
            FCT_GAMES.name: fct_games(events),
            FCT_ROOMS.name: fct_rooms(events),
        }
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game stages that were logged more than once for a player and room."""
    stage_events = read_events(spark, data_dir).filter(is_kind(*GAME_STAGES))
    return checks.check_unique(stage_events, ["event_name", "player_id", "room_id"])


def check_unique_in_window(
    spark: SparkSession, data_dir: str, clock: datetime = HOURLY_RUN_TIME
) -> DataFrame:
    """Return the game entries with duplicate join events on the day of `clock` or the day before."""
    join_events = read_events(spark, data_dir).filter(is_kind(JOIN))
    keys = ["date_utc", "player_id", "room_id", "tournament_id"]
    return checks.check_unique_in_window(
        join_events, keys, "date_utc", RefreshWindow.at(clock)
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated event log with the delivery count of each event."""
    return profile.deduplicate_events(read_events(spark, data_dir))


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, null and distinct counts per event name and column."""
    return profile.event_profile(read_events(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on event arrival delay."""
    return profile.arrival_delays(read_events(spark, data_dir))


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player-days where the player-day and game-entry facts do not match."""
    events = read_events(spark, data_dir)
    player_days = aggregate_player_days(
        events, ["coins_sink_tournaments", "matches_claimed"]
    )
    return audits.reconcile_facts(player_days, build_game_lifecycles(events))


def balance_ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players whose balances do not reconcile."""
    return audits.balance_ledger_breaks(read_events(spark, data_dir))


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game entries with missing stages, out-of-order stages or overclaimed rewards."""
    return audits.lifecycle_violations(read_events(spark, data_dir))


def room_term_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rooms whose join events conflict on tournament, fee or capacity."""
    return audits.room_term_conflicts(read_events(spark, data_dir))


def room_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final positions that are inconsistent with the scores in their room."""
    return audits.room_position_audit(read_events(spark, data_dir))


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games whose score is a high outlier for their tournament."""
    return audits.score_outliers(read_events(spark, data_dir))
