"""Scheduler entry point and replay of logged runs."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, unix_micros

from arenamart.functions.times import EPOCH, MINUTE, utc
from arenamart.plans.refresh import refresh_daily_player, refresh_games, refresh_rooms
from arenamart.plans.warehouse import Warehouse
from arenamart.session import run_concurrently
from arenamart.sources.window import DEFAULT_LOOKBACK, Lookback, RefreshWindow

logger = logging.getLogger(__name__)

# Table selectors. Hourly runs are scheduled at minute 5 and daily runs at 00:15 UTC.
HOURLY = "hourly"
DAILY = "daily"
SELECTORS = (HOURLY, DAILY)
SCHEDULE_OFFSETS = {HOURLY: 5 * MINUTE, DAILY: 15 * MINUTE}

SUCCESS = "success"
WINDOW_BOUNDS = ("start_date", "end_date", "start_time", "end_time")


def run_selection(
    events: DataFrame,
    warehouse: Warehouse,
    selector: str,
    clock: datetime,
    lookback: Lookback = DEFAULT_LOOKBACK,
) -> None:
    """Refresh games and rooms ('hourly') or player-days ('daily') as of `clock`.

    Each table refresh is idempotent, so a partially completed run can safely be retried.
    """
    if selector == HOURLY:
        run_concurrently(
            events.sparkSession,
            lambda: refresh_games(events, warehouse.games, clock, lookback),
            lambda: refresh_rooms(events, warehouse.rooms, clock, lookback),
        )
    elif selector == DAILY:
        refresh_daily_player(events, warehouse.daily_player, clock, lookback)
    else:
        raise ValueError(f"Unknown selector {selector!r}; expected one of {SELECTORS}")
    logger.info("The %s run covered %s", selector, RefreshWindow.at(clock, lookback))


def replay_runs(
    events: DataFrame,
    warehouse: Warehouse,
    runs: DataFrame,
    after: datetime,
    before: datetime,
) -> None:
    """Replay, in order, the successful scheduled runs that started between `after` and `before` (exclusive).

    Manual runs with an explicit refresh window are skipped.
    """
    started_at = col("started_at")
    scheduled_runs = runs.filter(
        (col("status") == SUCCESS)
        & col("selector").isin(*SELECTORS)
        & coalesce(*WINDOW_BOUNDS).isNull()
        & (started_at > utc(after))
        & (started_at < utc(before))
    )
    ordered_runs = scheduled_runs.orderBy("started_at", "run_id").select(
        "selector", unix_micros(started_at)
    )
    # Safe to collect to the driver: the schedule produces only about one run per hour.
    for selector, start_micros in ordered_runs.collect():
        run_selection(
            events, warehouse, selector, EPOCH + timedelta(microseconds=start_micros)
        )
