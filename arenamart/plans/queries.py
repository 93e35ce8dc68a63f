"""Entry points that run the refresh jobs on a data directory, each writing to a new scratch warehouse."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from arenamart import defaults
from arenamart.facts.as_written import FCT_GAMES_LEGACY, FCT_ROOMS_LEGACY
from arenamart.functions.times import EPOCH, utc_date
from arenamart.plans import coverage, rebuild, refresh, schedule
from arenamart.plans.lookback import estimate_lookback_hours
from arenamart.plans.warehouse import Warehouse
from arenamart.quality.checks import report_checks
from arenamart.scratch import scratch_path
from arenamart.session import run_concurrently
from arenamart.sources.inputs import filter_arrived_by, read_events, read_refresh_runs
from arenamart.sources.tables import DayTable, KeyedTable
from arenamart.sources.window import Lookback, RefreshWindow

Clocks = Sequence[datetime]


def refresh_daily_player(
    spark: SparkSession, data_dir: str, clocks: Clocks = defaults.DAILY_RUN_TIMES
) -> DataFrame:
    """Run the daily refresh at each time in `clocks` and return the daily player table."""
    return _run_refreshes_and_read(
        refresh.refresh_daily_player,
        _create_scratch_warehouse(spark).daily_player,
        data_dir,
        clocks,
    )


def refresh_games(
    spark: SparkSession, data_dir: str, clocks: Clocks = defaults.HOURLY_RUN_TIMES
) -> DataFrame:
    """Run the hourly refresh at each time in `clocks` and return the games table."""
    return _run_refreshes_and_read(
        refresh.refresh_games, _create_scratch_warehouse(spark).games, data_dir, clocks
    )


def refresh_rooms(
    spark: SparkSession, data_dir: str, clocks: Clocks = defaults.HOURLY_RUN_TIMES
) -> DataFrame:
    """Run the hourly refresh at each time in `clocks` and return the rooms table."""
    return _run_refreshes_and_read(
        refresh.refresh_rooms, _create_scratch_warehouse(spark).rooms, data_dir, clocks
    )


def refresh_games_as_written(
    spark: SparkSession, data_dir: str, clocks: Clocks = defaults.HOURLY_RUN_TIMES
) -> DataFrame:
    """Run the legacy hourly refresh at each time in `clocks` and return the games table."""
    table = DayTable(spark, FCT_GAMES_LEGACY, scratch_path(spark, "warehouse"))
    return _run_refreshes_and_read(
        refresh.refresh_games_as_written, table, data_dir, clocks
    )


def refresh_rooms_as_written(
    spark: SparkSession, data_dir: str, clocks: Clocks = defaults.HOURLY_RUN_TIMES
) -> DataFrame:
    """Run the legacy hourly refresh at each time in `clocks` and return the rooms table."""
    table = KeyedTable(spark, FCT_ROOMS_LEGACY, scratch_path(spark, "warehouse"))
    return _run_refreshes_and_read(
        refresh.refresh_rooms_as_written, table, data_dir, clocks
    )


def run_schedules(
    spark: SparkSession,
    data_dir: str,
    start: datetime = defaults.NIGHT_START,
    end: datetime = defaults.NIGHT_END,
) -> DataFrame:
    """Build a warehouse as of `start`, replay the scheduled runs until `end` and return its control totals."""
    events = read_events(spark, data_dir)
    warehouse = _build_warehouse_as_of(events, start)
    schedule.replay_runs(
        events, warehouse, read_refresh_runs(spark, data_dir), start, end
    )
    report_checks(warehouse.read(), RefreshWindow.at(end))
    return warehouse.control_totals()


def refresh_with_lookback(
    spark: SparkSession,
    data_dir: str,
    clocks: Clocks = defaults.DAILY_RUN_TIMES[-2:],
    share: float = 0.995,
) -> DataFrame:
    """Build at `clocks[0]`, refresh at `clocks[1]` with a lookback covering `share` of delays and return control totals."""
    events, (build_time, run_time) = read_events(spark, data_dir), clocks
    warehouse = _build_warehouse_as_of(events, build_time)
    lookback = Lookback(
        hours=estimate_lookback_hours(filter_arrived_by(events, run_time), share)
    )
    jobs = (
        partial(schedule.run_selection, events, warehouse, selector, run_time, lookback)
        for selector in schedule.SELECTORS
    )
    run_concurrently(spark, *jobs)
    return warehouse.control_totals().withColumn(
        "lookback_hours", lit(lookback.hours).cast("long")
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    outage_start: datetime = defaults.OUTAGE_START,
    window: RefreshWindow | None = defaults.BACKFILL_WINDOW,
) -> DataFrame:
    """Build a warehouse as of `outage_start`, backfill `window` and return its control totals."""
    events = read_events(spark, data_dir)
    warehouse = _build_warehouse_as_of(events, outage_start)
    rebuild.backfill(events, warehouse, window)
    return warehouse.control_totals()


def reprocess_late_events(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.HOURLY_RUN_TIME
) -> DataFrame:
    """Rerun the refresh at `clock` with late-arriving events and return the keys of the changed fact rows."""
    events = read_events(spark, data_dir)
    return rebuild.reprocess_late_events(
        events, _build_warehouse_as_of(events, clock), clock
    )


def refresh_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's window and the number of events it had to process."""
    return coverage.refresh_windows(
        read_events(spark, data_dir), read_refresh_runs(spark, data_dir)
    )


def events_missed_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that no successful run covered, per schedule and day."""
    return coverage.events_missed_by_schedule(
        read_events(spark, data_dir), read_refresh_runs(spark, data_dir)
    )


def date_window_catch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each day's arrivals fall within the next daily run's date window."""
    return coverage.date_window_coverage(read_events(spark, data_dir))


def hour_window_catch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each hour's arrivals fall within the next hourly run's time window."""
    return coverage.hour_window_coverage(read_events(spark, data_dir))


def _run_refreshes_and_read(
    refresh_fn: Callable[..., None],
    table: DayTable | KeyedTable,
    data_dir: str,
    clocks: Clocks,
) -> DataFrame:
    events = read_events(table.spark, data_dir)
    for run_time in clocks:
        refresh_fn(events, table, run_time)
    return table.read()


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.at(spark, scratch_path(spark, "warehouse"))


def _build_warehouse_as_of(events: DataFrame, clock: datetime) -> Warehouse:
    warehouse = _create_scratch_warehouse(events.sparkSession)
    rebuild.backfill(filter_arrived_by(events, clock), warehouse)
    return warehouse
