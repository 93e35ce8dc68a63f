"""Predefined full refreshes of the fact tables from a data directory.

Each creates or replaces its table in the `dwh` namespace and returns the stored rows. Files are written to
the `target` directory, or to a new scratch directory by default.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from arenamart.defaults import HOURLY_RUN_TIME
from arenamart.facts import as_written, daily_player, games, rooms
from arenamart.quality.checks import report_checks
from arenamart.scratch import scratch_path
from arenamart.sources.inputs import read_events
from arenamart.sources.tables import NAMESPACE, DayTable, KeyedTable
from arenamart.sources.window import RefreshWindow


def fct_daily_player(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the player-day table of matches, wins, spend and purchases."""
    table = DayTable(
        spark, daily_player.FCT_DAILY_PLAYER, _folder(spark, target), NAMESPACE
    )
    table.replace(daily_player.fct_daily_player(read_events(spark, data_dir)))
    return _read_with_key_checks(table)


def fct_games(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the game-entry table, which tracks each entry from join event to reward claim."""
    table = DayTable(spark, games.FCT_GAMES, _folder(spark, target), NAMESPACE)
    table.replace(games.fct_games(read_events(spark, data_dir)))
    return _read_with_key_checks(table)


def fct_rooms(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the room table of attributes, open duration, occupancy and coin flow."""
    table = KeyedTable(spark, rooms.FCT_ROOMS, _folder(spark, target), NAMESPACE)
    table.replace(rooms.fct_rooms(read_events(spark, data_dir)))
    return _read_with_key_checks(table)


def fct_daily_player_as_written(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the player-day table with the legacy overcount."""
    table = DayTable(
        spark, as_written.FCT_DAILY_PLAYER_LEGACY, _folder(spark, target), NAMESPACE
    )
    table.replace(
        as_written.build_legacy_fct_daily_player(read_events(spark, data_dir))
    )
    return table.read()


def fct_games_as_written(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    clock: datetime = HOURLY_RUN_TIME,
) -> DataFrame:
    """Rebuild the game-entry table with the legacy occupancy, which counts only the two hours before `clock`."""
    table = DayTable(
        spark, as_written.FCT_GAMES_LEGACY, _folder(spark, target), NAMESPACE
    )
    table.replace(
        as_written.build_legacy_fct_games(
            read_events(spark, data_dir), RefreshWindow.at(clock)
        )
    )
    return table.read()


def fct_rooms_as_written(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the room table with the legacy overcount."""
    table = KeyedTable(
        spark, as_written.FCT_ROOMS_LEGACY, _folder(spark, target), NAMESPACE
    )
    table.replace(as_written.build_legacy_fct_rooms(read_events(spark, data_dir)))
    return table.read()


def as_written_drift(
    spark: SparkSession, data_dir: str, clock: datetime = HOURLY_RUN_TIME
) -> DataFrame:
    """Count the values in each column that differ between the legacy and corrected tables."""
    return as_written.compute_legacy_drift(
        read_events(spark, data_dir), RefreshWindow.at(clock)
    )


def _folder(spark: SparkSession, target: str | None) -> str:
    return target or scratch_path(spark, "warehouse")


def _read_with_key_checks(table: DayTable | KeyedTable) -> DataFrame:
    """Read the table, report null and duplicate keys, and return its rows."""
    df = table.read()
    report_checks({table.spec.name: df})
    return df
