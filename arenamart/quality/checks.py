"""Data quality checks for the fact tables. Each check returns its failing rows, so an empty result is a pass."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit

from arenamart.facts.daily_player import FCT_DAILY_PLAYER
from arenamart.facts.games import FCT_GAMES
from arenamart.facts.rooms import FCT_ROOMS
from arenamart.sources.tables import DAY_COLUMN
from arenamart.sources.window import RefreshWindow

logger = logging.getLogger(__name__)

# The not-null column and the unique key of each table.
NOT_NULL_COLUMNS = {
    FCT_DAILY_PLAYER.name: "date_utc",
    FCT_GAMES.name: "date_utc",
    FCT_ROOMS.name: "room_id",
}
UNIQUE_KEYS = {
    spec.name: spec.keys for spec in (FCT_DAILY_PLAYER, FCT_GAMES, FCT_ROOMS)
}


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(col(column).isNull())


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count as `cnt`. Nulls are treated as equal."""
    return df.groupBy(*keys).agg(count("*").alias("cnt")).filter(col("cnt") > 1)


def check_unique_in_window(
    df: DataFrame, keys: Sequence[str], date_column: str, window: RefreshWindow
) -> DataFrame:
    """Run `check_unique` only on the dates in `window`, so older partitions are pruned."""
    return check_unique(df.filter(window.has_date(date_column)), keys)


def run_check_suite(
    tables: Mapping[str, DataFrame], window: RefreshWindow | None = None
) -> DataFrame:
    """Run the not-null and uniqueness checks on each table, returning `table_name`, `check_name`, `failures`, `passed`.

    If `window` is given, uniqueness checks on day-partitioned tables are limited to its dates.
    """
    results = []
    for name, df in tables.items():
        keys = UNIQUE_KEYS[name]
        if window and DAY_COLUMN in keys:
            duplicates = check_unique_in_window(df, keys, DAY_COLUMN, window)
        else:
            duplicates = check_unique(df, keys)
        results.append(
            _summarize_check(
                name, "not_null", check_not_null(df, NOT_NULL_COLUMNS[name])
            )
        )
        results.append(_summarize_check(name, "uniqueness", duplicates))
    return reduce(DataFrame.union, results)


def report_checks(
    tables: Mapping[str, DataFrame], window: RefreshWindow | None = None
) -> list[Row]:
    """Call `run_check_suite`, then log and return its two results per table. Failures do not modify any table."""
    results = run_check_suite(tables, window).collect()
    for result in results:
        level = logging.INFO if result.passed else logging.WARNING
        logger.log(
            level,
            "%s %s: %d failures",
            result.table_name,
            result.check_name,
            result.failures,
        )
    return results


def not_null_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the fact rows that fail their table's not-null check, identified by the ID columns of their key."""

    def get_table_failures(name: str) -> DataFrame:
        id_cols = [
            (
                col(column) if column in UNIQUE_KEYS[name] else lit(None).cast("string")
            ).alias(column)
            for column in ("player_id", "tournament_id", "room_id")
        ]
        failing_rows = check_not_null(tables[name], NOT_NULL_COLUMNS[name])
        label_cols = lit(name).alias("table_name"), lit(NOT_NULL_COLUMNS[name]).alias(
            "column_name"
        )
        return failing_rows.select(*label_cols, *id_cols)

    return reduce(DataFrame.union, map(get_table_failures, tables))


def _summarize_check(
    table_name: str, check_name: str, failing_rows: DataFrame
) -> DataFrame:
    return failing_rows.agg(
        lit(table_name).alias("table_name"),
        lit(check_name).alias("check_name"),
        count("*").alias("failures"),
        (count("*") == 0).alias("passed"),
    )
