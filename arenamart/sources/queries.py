"""Predefined scans and writes over a data directory. Tables are written to a new scratch directory and read back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arenamart.defaults import HOURLY_RUN_TIME, PREVIOUS_HOURLY_RUN_TIME
from arenamart.facts.rooms import FCT_ROOMS, fct_rooms
from arenamart.functions.events import CLOSE, FINISH, JOIN, PURCHASE, is_kind
from arenamart.scratch import scratch_path
from arenamart.sources import inputs, sinks
from arenamart.sources.csv_lines import rejected_lines
from arenamart.sources.inputs import filter_arrived_by, read_events, read_upload_lines
from arenamart.sources.schemas import EVENT_COLUMNS
from arenamart.sources.tables import DAY_COLUMN, NAMESPACE, KeyedTable
from arenamart.sources.window import RefreshWindow

# Columns of an existing room row that late-arriving events may update.
_CLOSING_COLUMNS = (
    "room_closing_time",
    "room_open_duration",
    "is_closed",
    "total_coins_rewards",
)


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full event log with its declared schema."""
    return read_events(spark, data_dir)


def scan_date_window(
    spark: SparkSession, data_dir: str, clock: datetime = HOURLY_RUN_TIME
) -> DataFrame:
    """Return the events whose `date_utc` is the date of `clock` or the day before."""
    return (
        read_events(spark, data_dir)
        .filter(RefreshWindow.at(clock).has_date())
        .select(*EVENT_COLUMNS)
    )


def scan_time_window(
    spark: SparkSession, data_dir: str, clock: datetime = HOURLY_RUN_TIME
) -> DataFrame:
    """Read one hourly refresh window from the day-partitioned log, using partition pruning."""
    return (
        write_partitioned(spark, data_dir)
        .filter(RefreshWindow.at(clock).has_event())
        .select(*EVENT_COLUMNS)
    )


def select_event_kind(
    spark: SparkSession, data_dir: str, kind: str = JOIN
) -> DataFrame:
    """Return the events of one kind, selecting only the columns populated for that kind."""
    return inputs.select_event_kind(read_events(spark, data_dir), kind)


def filter_event_kinds(
    spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = (FINISH, CLOSE)
) -> DataFrame:
    """Return the events of the given kinds; by default, those that carry match results."""
    return read_events(spark, data_dir).filter(is_kind(*kinds)).select(*EVENT_COLUMNS)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines that cannot be loaded, with their rejection reasons."""
    return rejected_lines(read_upload_lines(spark, data_dir))


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the catalog table `dwh.purchases`."""
    purchases = select_event_kind(spark, data_dir, PURCHASE)
    table_name = f"{NAMESPACE}.purchases"
    sinks.write_table(
        purchases, scratch_path(spark, "purchases"), catalog_name=table_name
    )
    return spark.table(table_name)


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log partitioned by day."""
    path = scratch_path(spark, "events-by-day")
    sinks.write_table(read_events(spark, data_dir), path, partition_by=[DAY_COLUMN])
    return inputs.scan_events(spark, path)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log clustered by player and timestamp, to speed up lookups of a player's history."""
    path = scratch_path(spark, "events-by-player")
    sinks.write_table(
        read_events(spark, data_dir), path, cluster_by=["player_id", "timestamp_utc"]
    )
    return inputs.scan_events(spark, path)


def overwrite_partitions(
    spark: SparkSession, data_dir: str, clock: datetime = HOURLY_RUN_TIME
) -> DataFrame:
    """Write the log as of `clock`, then overwrite its last two day partitions with their complete data."""
    events = read_events(spark, data_dir)
    path = scratch_path(spark, "events-by-day")
    sinks.write_table(filter_arrived_by(events, clock), path, partition_by=[DAY_COLUMN])
    sinks.overwrite_partitions(
        events.filter(RefreshWindow.at(clock).has_date()), path, [DAY_COLUMN]
    )
    return inputs.scan_events(spark, path)


def merge_upsert(
    spark: SparkSession, data_dir: str, clock: datetime = PREVIOUS_HOURLY_RUN_TIME
) -> DataFrame:
    """Write the rooms as of `clock`, then upsert full rows built from the events that arrived later."""
    return _merge_later_rooms(read_events(spark, data_dir), clock, update_columns=None)


def merge_update_columns(
    spark: SparkSession, data_dir: str, clock: datetime = PREVIOUS_HOURLY_RUN_TIME
) -> DataFrame:
    """Like `merge_upsert`, but update only the closing and reward columns of existing rooms."""
    return _merge_later_rooms(read_events(spark, data_dir), clock, _CLOSING_COLUMNS)


def _merge_later_rooms(
    events: DataFrame, clock: datetime, update_columns: tuple[str, ...] | None
) -> DataFrame:
    table = KeyedTable(
        events.sparkSession, FCT_ROOMS, scratch_path(events.sparkSession, "warehouse")
    )
    table.replace(fct_rooms(filter_arrived_by(events, clock)))
    table.merge(fct_rooms(events.filter(col("arrived_at") > clock)), update_columns)
    return table.read()
