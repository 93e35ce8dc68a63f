"""Jobs that build all three fact tables together: initial load, backfills and late-event reprocessing."""

from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from arenamart.facts.daily_player import FCT_DAILY_PLAYER, fct_daily_player
from arenamart.facts.games import FCT_GAMES, GAME_ENTRY_KEY, fct_games
from arenamart.operators.merge import find_changed_keys
from arenamart.plans.rooms import recompute_active_rooms, build_rooms
from arenamart.plans.warehouse import TABLE_NAMES, Warehouse
from arenamart.quality.checks import report_checks
from arenamart.scratch import materialize
from arenamart.session import run_concurrently
from arenamart.sources.tables import NAMESPACE, DayTable, KeyedTable
from arenamart.sources.uploads import UploadLoader
from arenamart.sources.window import RefreshWindow

_DAY_PARTITIONED_MODELS = {FCT_DAILY_PLAYER: fct_daily_player, FCT_GAMES: fct_games}


def build_warehouse(
    spark: SparkSession,
    upload_dir: str,
    target_dir: str,
    namespace: str | None = NAMESPACE,
    line_separator: str | None = None,
) -> Warehouse:
    """Load the CSV uploads, build the fact tables and report the data quality checks.

    Safe to rerun, including after an interruption: it loads only the missing data and rebuilds the tables.
    """
    loader = UploadLoader.of_warehouse(spark, target_dir)
    loader.load(upload_dir, line_separator)
    warehouse = Warehouse.at(spark, target_dir, namespace)
    backfill(loader.events(), warehouse)
    report_checks(warehouse.read())
    return warehouse


def backfill(
    events: DataFrame,
    warehouse: Warehouse,
    window: RefreshWindow | None = None,
    only: Collection[str] = TABLE_NAMES,
) -> None:
    """Rebuild the date partitions and rooms covered by `window` in the tables named in `only` (all by default).

    A table is fully rebuilt if no window is given or if it does not exist yet.
    """

    def rebuild_table(table: DayTable | KeyedTable) -> None:
        if window and table.exists():
            _store(table, _recompute_window(table, events, window))
        elif isinstance(table, DayTable):
            table.replace(_DAY_PARTITIONED_MODELS[table.spec](events))
        else:
            build_rooms(events, table)

    tables = [table for table in warehouse.tables if table.spec.name in only]
    run_concurrently(
        events.sparkSession, *(partial(rebuild_table, table) for table in tables)
    )


def reprocess_late_events(
    events: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Rerun the refresh at `run_time` with late-arriving events and return the keys of the changed fact rows."""
    window = RefreshWindow.at(run_time)

    def reprocess_table(table: DayTable | KeyedTable) -> DataFrame:
        recomputed_df = materialize(
            _recompute_window(table, events, window), table.spec.name
        )
        existing_df = (
            table.read().filter(window.has_date())
            if isinstance(table, DayTable)
            else table.read()
        )
        # Materialize the diff before the existing rows are overwritten.
        changes = materialize(
            find_changed_keys(existing_df, recomputed_df, table.spec.keys),
            "corrections",
        )
        _store(table, recomputed_df)
        return changes.withColumn("table_name", lit(table.spec.name))

    changes_per_table = run_concurrently(
        events.sparkSession,
        *(partial(reprocess_table, table) for table in warehouse.tables)
    )
    all_changes = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        changes_per_table,
    )
    return all_changes.select("table_name", *GAME_ENTRY_KEY, "change_kind")


def _recompute_window(
    table: DayTable | KeyedTable, events: DataFrame, window: RefreshWindow
) -> DataFrame:
    """Recompute the rows of `table` covered by `window`, matching the result of a full build."""
    if isinstance(table, DayTable):
        return _DAY_PARTITIONED_MODELS[table.spec](events.filter(window.has_date()))
    return recompute_active_rooms(events, table, window)


def _store(table: DayTable | KeyedTable, df: DataFrame) -> None:
    if isinstance(table, DayTable):
        table.overwrite_days(df)
    else:
        table.merge(df)
