"""Incremental refreshes of individual fact tables.

Each run reads the events that had arrived by its run time (`clock`) and does a full build if the table does not
exist. Rows are always recomputed rather than incremented, so reruns and restarts are idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from arenamart.facts.as_written import build_legacy_fct_games, build_legacy_fct_rooms
from arenamart.facts.daily_player import fct_daily_player
from arenamart.facts.games import fct_games
from arenamart.plans.rooms import (
    recompute_active_rooms,
    build_rooms,
    append_arrivals_to_ledger,
)
from arenamart.session import run_concurrently
from arenamart.sources.inputs import filter_arrived_by
from arenamart.sources.tables import DayTable, KeyedTable
from arenamart.sources.window import DEFAULT_LOOKBACK, Lookback, RefreshWindow


def refresh_daily_player(
    events: DataFrame,
    table: DayTable,
    clock: datetime,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> None:
    """Recompute the date partitions in the lookback window (yesterday and today by default)."""
    arrived_events = filter_arrived_by(events, clock)
    window = RefreshWindow.at(clock, lookback)
    if table.exists():
        table.overwrite_days(fct_daily_player(arrived_events.filter(window.has_date())))
    else:
        table.replace(fct_daily_player(arrived_events))


def refresh_games(
    events: DataFrame,
    table: DayTable,
    clock: datetime,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> None:
    """Recompute each date partition that overlaps the hourly lookback window, using all of that day's events."""
    arrived_events = filter_arrived_by(events, clock)
    window = RefreshWindow.at(clock, lookback).narrowed_to_times()
    if table.exists():
        table.overwrite_days(fct_games(arrived_events.filter(window.has_date())))
    else:
        table.replace(fct_games(arrived_events))


def refresh_rooms(
    events: DataFrame,
    table: KeyedTable,
    clock: datetime,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> None:
    """Upsert the rooms that were active during the hourly lookback window."""
    arrived_events = filter_arrived_by(events, clock)
    if table.exists():
        active_rooms = recompute_active_rooms(
            arrived_events, table, RefreshWindow.at(clock, lookback), clock
        )
        run_concurrently(
            table.spark,
            lambda: table.merge(active_rooms),
            lambda: append_arrivals_to_ledger(arrived_events, table),
        )
    else:
        build_rooms(arrived_events, table)


def refresh_games_as_written(
    events: DataFrame, table: DayTable, clock: datetime
) -> None:
    """Run the legacy hourly refresh, which overwrites whole partitions with two hours of games and loses earlier ones."""
    arrived_events = filter_arrived_by(events, clock)
    window = RefreshWindow.at(clock)
    if table.exists():
        table.overwrite_days(fct_games(arrived_events.filter(window.has_event())))
    else:
        table.replace(build_legacy_fct_games(arrived_events, window))


def refresh_rooms_as_written(
    events: DataFrame, table: KeyedTable, clock: datetime
) -> None:
    """Run the legacy hourly merge, which overwrites room totals with two-hour totals and duplicates null-key rows."""
    arrived_events = filter_arrived_by(events, clock)
    window = RefreshWindow.at(clock)
    if table.exists():
        table.merge(
            build_legacy_fct_rooms(arrived_events.filter(window.has_event())),
            match_nulls=False,
        )
    else:
        table.replace(build_legacy_fct_rooms(arrived_events))
